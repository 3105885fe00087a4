"""Trade activity reports, the trade blotter and fact slicing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.functions.dates import as_date, month_key
from ingot.functions.numeric import SUM_MONEY, mean, money
from ingot.operators.common import active_trades

LARGE_TRADE_USD = 5_000_000


def trade_activity(trades: DataFrame, metals: DataFrame) -> DataFrame:
    """Non-cancelled trades by month, asset class, metal, side and trade type."""
    rows = (active_trades(trades).join(metals.select("symbol", "asset_class", "metal_name"), "symbol")
            .withColumn("trade_month", month_key(F.col("trade_date"))))
    agg = rows.groupBy("trade_month", "asset_class", "metal_name", "buy_sell", "trade_type").agg(
        F.count(F.lit(1)).alias("trade_count"),
        money(F.sum("quantity")).alias("total_quantity"),
        money(mean("quantity")).alias("avg_quantity"),
        money(F.sum("notional_usd")).alias("total_notional_usd"),
        money(mean("notional_usd")).alias("avg_notional_usd"),
    )
    return agg.orderBy(F.col("trade_month").desc(), F.col("total_notional_usd").desc_nulls_last(),
                       "asset_class", "metal_name", "buy_sell", "trade_type")


def trader_scorecard(trades: DataFrame) -> DataFrame:
    """Per trader and book, all statuses: metals traded, counts, notional and a count per status."""
    agg = trades.groupBy("trader", "book_id").agg(
        F.count_distinct("symbol").alias("metal_count"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("notional_usd").cast(SUM_MONEY).alias("total_notional_usd"),
        money(mean("notional_usd")).alias("avg_notional_usd"),
        *[F.count_if(F.col("status") == s).alias(s.lower())
          for s in ("Confirmed", "Pending", "Settled", "Cancelled")],
    )
    return agg.orderBy(F.col("total_notional_usd").desc_nulls_last(), F.col("trader").asc_nulls_last(), "book_id")


def monthly_activity(trades: DataFrame) -> DataFrame:
    """Non-cancelled trade count, total and mean notional by month, desk and side."""
    agg = (active_trades(trades).withColumn("trade_month", month_key(F.col("trade_date")))
           .groupBy("trade_month", "desk", "buy_sell")
           .agg(F.count(F.lit(1)).alias("trade_count"),
                money(F.sum("notional_usd")).alias("total_notional_usd"),
                money(mean("notional_usd")).alias("avg_notional_usd")))
    return agg.orderBy("trade_month", "desk", "buy_sell")


def trade_blotter(trades: DataFrame, limit: int | None = None) -> DataFrame:
    """Every trade with calendar days to settle, price against spot at trade and a large flag.

    ``limit`` keeps the first rows in trade-date order, as the blotter sheet does.
    """
    vs_spot = (F.when(F.col("spot_at_trade").isNull(), "N/A")
               .when(F.col("trade_price") > F.col("spot_at_trade"), "Above").otherwise("At/Below"))
    out = trades.select(
        "trade_id", "trade_date", "settlement_date", "symbol", "buy_sell", "notional_usd",
        F.datediff("settlement_date", "trade_date").cast("int").alias("days_to_settle"),
        vs_spot.alias("price_vs_spot"),
        (F.col("notional_usd") > LARGE_TRADE_USD).alias("large_trade"),
    )
    if limit is not None:
        out = out.orderBy("trade_date", "trade_id").limit(limit)
    return out


def slice_facts(fact: DataFrame, date_col: str, metals: DataFrame | None = None, *,
                start: str | dt.date | None = None, end: str | dt.date | None = None,
                desks: Sequence[str] | None = None, books: Sequence[str] | None = None,
                symbols: Sequence[str] | None = None, asset_classes: Sequence[str] | None = None,
                statuses: Sequence[str] | None = None, sides: Sequence[str] | None = None,
                trade_types: Sequence[str] | None = None) -> DataFrame:
    """Rows of a trade or PnL fact meeting every given filter; columns unchanged.

    Filters are plain column predicates, so they reach the scan of the fact where
    the column is stored. Asset classes go through a semi-join to the filtered
    metals dimension. A null value fails any filter on its column.
    """
    out = fact
    if start is not None:
        out = out.filter(F.col(date_col) >= F.lit(as_date(start)))
    if end is not None:
        out = out.filter(F.col(date_col) <= F.lit(as_date(end)))
    for col, values in (("desk", desks), ("book_id", books), ("symbol", symbols), ("status", statuses),
                        ("buy_sell", sides), ("trade_type", trade_types)):
        if values is not None:
            out = out.filter(F.col(col).isin(*values))
    if asset_classes is not None:
        if metals is None:
            raise ValueError("filtering by asset class needs the metals table")
        classes = metals.filter(F.col("asset_class").isin(*asset_classes)).select("symbol")
        out = out.join(classes, "symbol", "left_semi")
    return out.select(*fact.columns)
