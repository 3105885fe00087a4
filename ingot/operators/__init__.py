"""Report and risk operators: pure functions from DataFrames to lazy DataFrames."""
