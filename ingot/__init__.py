"""ingot: Spark-native risk and PnL reporting for a metals trading desk.

The package validates and loads landed trade, price, position and PnL feeds
with a full audit trail, nets trades into positions, marks them to market and
reports PnL attribution, exposure, concentration, counterparty limits,
settlement ladders, volatility and correlation. Every operator is a function
from DataFrames to a lazy DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
