"""The dashboard's measures for every combination of its slicers."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.functions.numeric import MONEY, SUM_MONEY
from ingot.operators.common import active_trades, is_buy, is_sell
from ingot.sources.feeds import OPEN_STATUSES

SLICERS = ("asset_class", "book_id", "desk", "symbol")
FINEST = ",".join(SLICERS)
COUNTS = ("active_trade_count", "winning_positions", "losing_positions")
SUMS = ("total_notional_usd", "gross_long_usd", "gross_short_usd", "total_pnl_usd", "total_mtm_usd", "total_cost_usd")
CUBE_COLUMNS = ("report_date", "sliced_by", *SLICERS, "active_trade_count", "total_notional_usd", "largest_trade_usd",
                "gross_long_usd", "gross_short_usd", "total_pnl_usd", "total_mtm_usd", "total_cost_usd",
                "winning_positions", "losing_positions")


def _merged() -> list[Column]:
    """Every measure of a group from its parts; counts and sums over nothing are 0."""
    return [*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS),
            *(F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY).alias(c) for c in SUMS),
            F.max("largest_trade_usd").cast(MONEY).alias("largest_trade_usd")]


def cube_cells(trades: DataFrame, pnl: DataFrame, metals: DataFrame) -> DataFrame:
    """The cube's finest rows: one per date and combination of all four slicers.

    Trades count on their trade date unless cancelled, PnL snapshots on theirs. A symbol that
    ``metals`` lacks has no asset class. Both tables are summed before anything is shuffled, and the
    result holds dates × books × symbols rows, whatever the number of trades.
    """
    notional, is_open = F.col("notional_usd"), F.col("status").isin(*OPEN_STATUSES)
    keys = ["report_date", "book_id", "desk", "symbol"]
    traded = active_trades(trades).withColumnRenamed("trade_date", "report_date").groupBy(*keys).agg(
        F.count("*").alias("active_trade_count"), F.sum(notional).alias("total_notional_usd"),
        F.max(notional).alias("largest_trade_usd"), F.sum(F.when(is_open & is_buy(), notional)).alias("gross_long_usd"),
        F.sum(F.when(is_open & is_sell(), notional)).alias("gross_short_usd"))
    result = F.col("unrealised_pnl")
    valued = pnl.withColumnRenamed("pnl_date", "report_date").groupBy(*keys).agg(
        F.sum(result).alias("total_pnl_usd"), F.sum("mtm_value_usd").alias("total_mtm_usd"),
        F.sum("cost_basis_usd").alias("total_cost_usd"), F.count_if(result > 0).alias("winning_positions"),
        F.count_if(result < 0).alias("losing_positions"))
    cells = traded.unionByName(valued, allowMissingColumns=True).groupBy(*keys).agg(*_merged())
    return (cells.join(metals.select("symbol", "asset_class"), "symbol", "left")
            .withColumn("sliced_by", F.lit(FINEST)).select(*CUBE_COLUMNS))


def roll_up(cells: DataFrame) -> DataFrame:
    """All 16 slicings of the finest rows, from the whole day (``sliced_by`` '') to the cells themselves.

    ``sliced_by`` tells a slicer that a row doesn't use from one whose value is null.
    """
    sets = [("report_date", *chosen) for n in range(len(SLICERS) + 1) for chosen in combinations(SLICERS, n)]
    used = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICERS])
    return (cells.drop("sliced_by").groupingSets(sets, "report_date", *SLICERS)
            .agg(used.alias("sliced_by"), *_merged()).select(*CUBE_COLUMNS))


def dashboard_cube(trades: DataFrame, pnl: DataFrame, metals: DataFrame) -> DataFrame:
    """Trade, exposure and PnL measures per date for every combination of the dashboard's slicers."""
    return roll_up(cube_cells(trades, pnl, metals))
