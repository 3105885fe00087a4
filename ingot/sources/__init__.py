"""Feed contracts, readers, validation, loading and sinks."""
