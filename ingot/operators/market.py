"""Spot price analytics: returns, volatility, moving averages, moves, ranges and overrides.

Price windows are partitioned by symbol and ordered by date. The price history
holds one row per symbol and day, so every window partition is one symbol's
series, whatever the size of the trade data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.text import trimmed

TRADING_DAYS = 252
ANNUALISE = math.sqrt(TRADING_DAYS) * 100


def _series() -> Window:
    return Window.partitionBy("symbol").orderBy("price_date")


def log_returns(prices: DataFrame) -> DataFrame:
    """ln(spot / previous observed spot) per symbol; the first row of each symbol has none."""
    prev = F.lag("spot_price").over(_series())
    out = prices.select("symbol", "price_date", "spot_price", prev.alias("_prev"))
    ret = F.when(F.col("_prev") > 0, F.log(F.col("spot_price").cast("double") / F.col("_prev").cast("double")))
    return out.filter(F.col("_prev").isNotNull()).select("symbol", "price_date", "spot_price",
                                                          ret.alias("log_return"))


def realised_volatility(prices: DataFrame, metals: DataFrame, window: int = 30) -> DataFrame:
    """Population volatility of each return and up to ``window`` − 1 before it, annualised, in percent."""
    frame = _series().rowsBetween(1 - window, 0)
    vol = F.round(F.stddev_pop("log_return").over(frame) * ANNUALISE, 4)
    rets = log_returns(prices).join(metals.select("symbol", "metal_name"), "symbol")
    return (rets.select("symbol", "metal_name", "price_date", "log_return", vol.alias("volatility_30d_pct"))
            .orderBy("symbol", F.col("price_date").desc()))


def rolling_volatility(prices: DataFrame, window: int = 30) -> DataFrame:
    """Sample volatility over a trailing window of returns, kept once it holds enough returns."""
    frame = _series().rowsBetween(1 - window, 0)
    need = max(5, window // 2)
    rets = log_returns(prices)
    out = rets.select("symbol", "price_date",
                      F.round(F.stddev_samp("log_return").over(frame) * ANNUALISE, 4).alias("volatility_pct"),
                      F.count("log_return").over(frame).alias("_n"))
    return out.filter(F.col("_n") >= need).drop("_n")


def volatility_summary(prices: DataFrame) -> DataFrame:
    """Per symbol: the latest rolling volatility, all-history high and low spot and range percent."""
    vol = (rolling_volatility(prices, 30).groupBy("symbol")
           .agg(F.max_by("volatility_pct", "price_date").alias("_vol")))
    span = prices.groupBy("symbol").agg(F.max("spot_price").alias("_hi"), F.min("spot_price").alias("_lo"))
    j = span.join(vol, "symbol", "left")
    rng = F.when(F.col("_lo") > 0, F.round(F.try_divide((F.col("_hi") - F.col("_lo")) * 100, F.col("_lo")), 2))
    out = j.select("symbol",
                   F.coalesce(F.round("_vol", 2), F.lit(0.0)).cast("double").alias("current_volatility_pct"),
                   F.round("_hi", 4).cast("double").alias("high_spot"),
                   F.round("_lo", 4).cast("double").alias("low_spot"),
                   F.coalesce(rng.cast("double"), F.lit(0.0)).alias("range_pct"))
    return out.orderBy(F.col("current_volatility_pct").desc(), "symbol")


def price_moving_average(prices: DataFrame, window: int = 30) -> DataFrame:
    """Mean spot of each row and up to ``window`` − 1 earlier rows of its symbol."""
    frame = _series().rowsBetween(1 - window, 0)
    return prices.select("symbol", "price_date", "spot_price",
                         F.round(F.try_divide(F.sum("spot_price").over(frame), F.count("spot_price").over(frame).cast("decimal(20,0)")), 4).cast("double").alias("moving_average"),
                         F.count("spot_price").over(frame).cast("int").alias("obs_count"))


def spot_moves(prices: DataFrame) -> DataFrame:
    """Per symbol: latest spot, the previous observed spot, percent move and an arrow.

    Only the last two rows per symbol matter, so ``max_by`` over a struct of the
    latest row and its lag keeps the window to one pass per symbol.
    """
    prev = F.lag("spot_price").over(_series())
    rows = prices.select("symbol", "price_date", "spot_price", prev.alias("prior_spot"))
    last = rows.groupBy("symbol").agg(
        F.max_by(F.struct("price_date", "spot_price", "prior_spot"), "price_date").alias("_l"))
    move = F.try_divide((F.col("_l.spot_price") - F.col("_l.prior_spot")) * 100, F.col("_l.prior_spot"))
    move = F.coalesce(F.when(F.col("_l.prior_spot") != 0, move).cast("double"), F.lit(0.0))
    out = last.select("symbol", F.col("_l.price_date").alias("latest_date"),
                      F.col("_l.spot_price").alias("latest_spot"), F.col("_l.prior_spot").alias("prior_spot"),
                      move.alias("spot_move_pct"))
    return out.withColumn("direction", F.when(F.col("spot_move_pct") >= 0, "▲").otherwise("▼")).orderBy("symbol")


def price_range(prices: DataFrame, days: int = 30) -> DataFrame:
    """High, low and the latest spot's place in the range over ``days`` calendar days per symbol."""
    last = F.max("price_date").over(Window.partitionBy("symbol"))
    rows = prices.withColumn("_last", last).filter(F.col("price_date") > F.date_sub("_last", days))
    agg = rows.groupBy("symbol").agg(F.max_by("spot_price", "price_date").alias("latest_spot"),
                                     F.max("spot_price").alias("high_30d"), F.min("spot_price").alias("low_30d"))
    span = F.col("high_30d") - F.col("low_30d")
    pos = F.when(span != 0, F.try_divide((F.col("latest_spot") - F.col("low_30d")) * 100, span)).cast("double")
    return agg.select("symbol", "latest_spot", "high_30d", "low_30d",
                      F.coalesce(pos, F.lit(0.0)).alias("range_position_pct")).orderBy("symbol")


def approved_overrides(overrides: DataFrame) -> DataFrame:
    """The winning approved override per (price_date, symbol): latest approval, then larger id.

    Only Approved requests with a non-blank reason and approver apply.
    """
    ok = (overrides.filter((F.col("approval_status") == "Approved") & trimmed("reason").isNotNull()
                           & trimmed("approved_by").isNotNull()))
    order = F.struct(F.col("approved_at"), F.col("override_id"))
    return ok.groupBy("price_date", "symbol").agg(
        F.max_by(F.struct("override_id", "override_price", "reason", "approved_by", "approved_at"), order)
        .alias("_o"))


def apply_price_overrides(prices: DataFrame, overrides: DataFrame) -> DataFrame:
    """Price history with approved overrides applied; ``overridden`` marks the replaced prices."""
    win = approved_overrides(overrides).select(
        "price_date", "symbol", F.col("_o.override_id").alias("override_id"),
        F.col("_o.override_price").alias("_price"))
    j = prices.join(win, ["price_date", "symbol"], "left")
    return j.select("price_date", "symbol", F.col("spot_price").alias("vendor_price"),
                    F.coalesce("_price", "spot_price").cast("decimal(18,6)").alias("spot_price"),
                    F.col("override_id").isNotNull().alias("overridden"), "override_id")


def override_audit(prices: DataFrame, overrides: DataFrame) -> DataFrame:
    """One audit row per applied override: old and new price, reason and approver."""
    win = approved_overrides(overrides)
    return prices.join(win, ["price_date", "symbol"]).select(
        "price_date", "symbol", F.col("_o.override_id").alias("override_id"),
        F.col("spot_price").alias("old_price"), F.col("_o.override_price").alias("new_price"),
        F.col("_o.reason").alias("reason"), F.col("_o.approved_by").alias("approved_by"),
        F.col("_o.approved_at").alias("approved_at"))
