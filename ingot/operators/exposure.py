"""Exposure, concentration, counterparty and settlement reports over the trades table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.dates import as_date, week_key
from ingot.functions.numeric import SUM_MONEY, SUM_QUANTITY, mean, money, ratio, sum_if
from ingot.operators.common import active_trades, is_buy, is_sell, live_trades, open_trades, signed
from ingot.sources.feeds import SYMBOLS

DEFAULT_AS_OF = "2024-12-31"
DEFAULT_CREDIT_LIMIT = 25_000_000
HIGH_BOOK_SHARE = 0.40
MEDIUM_BOOK_SHARE = 0.25


def _zero_money() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def _gross_legs(long_cond: Column, short_cond: Column) -> list[Column]:
    """Gross long and short notional (0 when a side has no trades) and their net."""
    long_ = F.coalesce(sum_if(long_cond, F.col("notional_usd")), _zero_money()).cast(SUM_MONEY)
    short_ = F.coalesce(sum_if(short_cond, F.col("notional_usd")), _zero_money()).cast(SUM_MONEY)
    return [long_.alias("gross_long_usd"), short_.alias("gross_short_usd")]


def _with_net(df: DataFrame) -> DataFrame:
    return df.withColumn("net_exposure_usd",
                         (F.col("gross_long_usd") - F.col("gross_short_usd")).cast(SUM_MONEY))


def open_exposure(trades: DataFrame, metals: DataFrame) -> DataFrame:
    """Open trades per metal: gross long (Buy), gross short (Sell), net and trade count."""
    agg = (open_trades(trades).groupBy("symbol")
           .agg(*_gross_legs(is_buy(), is_sell()), F.count(F.lit(1)).alias("trade_count")))
    out = _with_net(agg).join(metals.select("symbol", "metal_name"), "symbol")
    return (out.select("symbol", "metal_name", "gross_long_usd", "gross_short_usd", "net_exposure_usd",
                       "trade_count")
            .orderBy(F.abs("net_exposure_usd").desc(), "symbol"))


def concentration_flag(share: Column, high: str = "⚠ HIGH", medium: str = "~ MEDIUM",
                       normal: str = "✓ NORMAL") -> Column:
    """Above 0.40 of the total is high, above 0.25 medium, otherwise normal."""
    return (F.when(share > HIGH_BOOK_SHARE, high).when(share > MEDIUM_BOOK_SHARE, medium)
            .otherwise(normal))


def _book_shares(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Open notional per book with the portfolio total and the unrounded share."""
    per_book = (open_trades(trades).groupBy("book_id")
                .agg(F.sum("notional_usd").cast(SUM_MONEY).alias("book_notional_usd"))
                .join(books.select("book_id", "desk"), "book_id"))
    total = F.sum("book_notional_usd").over(Window.partitionBy()).cast(SUM_MONEY)
    return (per_book.withColumn("portfolio_total_usd", total)
            .withColumn("_share", ratio(F.col("book_notional_usd"), F.col("portfolio_total_usd"))))


def book_concentration(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Share of open notional per book, flagged HIGH above 40% and MEDIUM above 25%.

    The total is a window over the per-book aggregate, a handful of rows, so no
    trade-level data is re-read or broadcast.
    """
    shares = _book_shares(trades, books)
    pct = F.round(F.col("_share") * 100, 2).cast("double")
    return (shares.select("book_id", "desk", "book_notional_usd", "portfolio_total_usd",
                          pct.alias("share_pct"), concentration_flag(F.col("_share")).alias("concentration_flag"),
                          "_share")
            .orderBy(F.col("_share").desc_nulls_last(), "book_id").drop("_share"))


def settlement_ladder(trades: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                      weeks: int | None = None) -> DataFrame:
    """Weekly cash ladder of open trades settling on or after ``as_of``.

    Weeks are Monday-based ``%Y-%W`` keys; a week spanning New Year splits in two.
    Cash out is Buy notional, cash in Sell notional. ``weeks`` keeps the leading
    weeks only.
    """
    rows = open_trades(trades).filter(F.col("settlement_date") >= F.lit(as_date(as_of)))
    agg = (rows.withColumn("settle_week", week_key(F.col("settlement_date")))
           .groupBy("settle_week")
           .agg(F.min("settlement_date").alias("first_settlement"),
                F.max("settlement_date").alias("last_settlement"),
                F.count(F.lit(1)).alias("trade_count"),
                F.count_distinct("symbol").alias("metal_count"),
                F.coalesce(sum_if(is_buy(), F.col("notional_usd")), _zero_money()).cast(SUM_MONEY)
                .alias("cash_out_usd"),
                F.coalesce(sum_if(is_sell(), F.col("notional_usd")), _zero_money()).cast(SUM_MONEY)
                .alias("cash_in_usd")))
    out = agg.withColumn("net_cash_usd", (F.col("cash_in_usd") - F.col("cash_out_usd")).cast(SUM_MONEY))
    out = out.orderBy("settle_week")
    return out.limit(weeks) if weeks is not None else out


def counterparty_gross(trades: DataFrame) -> DataFrame:
    """Open gross notional per counterparty as loaded (null is its own group)."""
    return (open_trades(trades).groupBy("counterparty")
            .agg(F.sum("notional_usd").cast(SUM_MONEY).alias("gross_exposure_usd")))


def counterparty_exposure(trades: DataFrame) -> DataFrame:
    """Open trades per counterparty: counts, distinct metals and books, gross, net, mean, largest.

    One counterparty can hold a large share of all rows; the aggregate combines
    map-side, so that key costs one partial row per task, and the two distinct
    counts are planned by Spark's expand-based distinct aggregation.
    """
    agg = open_trades(trades).groupBy("counterparty").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.count_distinct("symbol").alias("metal_count"),
        F.count_distinct("book_id").alias("book_count"),
        F.sum("notional_usd").cast(SUM_MONEY).alias("gross_exposure_usd"),
        F.sum(signed("notional_usd")).cast(SUM_MONEY).alias("net_exposure_usd"),
        money(mean("notional_usd")).alias("avg_trade_usd"),
        F.max("notional_usd").alias("largest_trade_usd"),
    )
    return agg.orderBy(F.col("gross_exposure_usd").desc_nulls_last(), F.col("counterparty").asc_nulls_last())


def long_short_imbalance(trades: DataFrame, metals: DataFrame) -> DataFrame:
    """Long versus short quantity of live trades per metal; above 50% imbalance is flagged."""
    agg = live_trades(trades).groupBy("symbol").agg(
        F.coalesce(sum_if(is_buy(), F.col("quantity")), F.lit(0)).cast(SUM_QUANTITY).alias("long_qty"),
        F.coalesce(sum_if(is_sell(), F.col("quantity")), F.lit(0)).cast(SUM_QUANTITY).alias("short_qty"))
    gross = F.col("long_qty") + F.col("short_qty")
    raw = F.try_divide(F.abs(F.col("long_qty") - F.col("short_qty")) * 100, gross)
    raw = F.when(gross != 0, raw)
    out = (agg.join(metals.select("symbol", "metal_name"), "symbol")
           .withColumn("net_qty", (F.col("long_qty") - F.col("short_qty")).cast(SUM_QUANTITY))
           .withColumn("_imb", raw)
           .withColumn("imbalance_pct", F.round("_imb", 2).cast("double"))
           .withColumn("balance_flag", F.when(F.col("_imb") > 50, "⚠ IMBALANCED").otherwise("✓ BALANCED")))
    return (out.select("symbol", "metal_name", "long_qty", "short_qty", "net_qty", "imbalance_pct",
                       "balance_flag", "_imb")
            .orderBy(F.col("_imb").desc_nulls_last(), "symbol").drop("_imb"))


def _metal_gross(trades: DataFrame, keys: list[str], short_cond: Column) -> DataFrame:
    """Non-cancelled gross long, short and net per key with the unrounded share of gross."""
    agg = active_trades(trades).groupBy(*keys).agg(*_gross_legs(is_buy(), short_cond),
                                                   F.count(F.lit(1)).alias("trade_count"))
    gross = F.col("gross_long_usd") + F.col("gross_short_usd")
    total = F.sum(gross).over(Window.partitionBy())
    return _with_net(agg).withColumn("_share", F.coalesce(ratio(gross, total), F.lit(0)))


def active_exposure(trades: DataFrame) -> DataFrame:
    """Non-cancelled gross long, short and net per (metal, symbol) with a 4 dp share of gross."""
    out = _metal_gross(trades, ["metal", "symbol"], is_sell())
    return (out.select("metal", "symbol", "gross_long_usd", "gross_short_usd", "net_exposure_usd", "trade_count",
                       F.round(F.col("_share"), 4).cast("double").alias("concentration"))
            .orderBy(F.abs("net_exposure_usd").desc(), "metal", "symbol"))


def concentration_tier(share: Column) -> Column:
    """(0, 0.10] Normal, (0.10, 0.25] Elevated, (0.25, 0.40] Medium, (0.40, 1] HIGH; 0 has none."""
    return (F.when((share > 0) & (share <= 0.10), "Normal")
            .when((share > 0.10) & (share <= 0.25), "Elevated")
            .when((share > 0.25) & (share <= 0.40), "Medium")
            .when((share > 0.40) & (share <= 1), "HIGH"))


def concentration_tiers(trades: DataFrame, threshold: float = 0.40) -> DataFrame:
    """Tier each metal's rounded share of gross; ``breach`` when it is above ``threshold``."""
    ex = active_exposure(trades)
    return (ex.select("metal", "symbol", "concentration",
                      concentration_tier(F.col("concentration")).alias("tier"),
                      (F.col("concentration") > threshold).alias("breach"))
            .orderBy(F.col("concentration").desc(), "metal", "symbol"))


def exposure_flags(trades: DataFrame) -> DataFrame:
    """Exposure sheet per metal name: any non-Buy side counts short; unrounded share with flags."""
    out = _metal_gross(trades, ["metal"], ~is_buy())
    flag = concentration_flag(F.col("_share"), "⚠ HIGH", "~ MED", "✓ OK")
    return (out.select("metal", "gross_long_usd", "gross_short_usd", "net_exposure_usd",
                       F.col("_share").cast("double").alias("share"), flag.alias("flag"))
            .withColumn("alert", F.when(F.col("flag") == "⚠ HIGH", "BREACH"))
            .orderBy(F.col("metal").asc_nulls_last()))


def top_counterparties(trades: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (1 to 50) counterparties with the largest non-cancelled gross notional.

    A top-k report: the aggregate has one row per counterparty, and Spark's
    ``TakeOrderedAndProject`` keeps only ``n`` rows per task before the final merge.
    """
    if not 1 <= n <= 50:
        raise ValueError("n must be between 1 and 50")
    agg = (active_trades(trades).filter(F.col("counterparty").isNotNull())
           .groupBy("counterparty")
           .agg(F.sum("notional_usd").cast(SUM_MONEY).alias("gross_notional_usd"),
                F.count(F.lit(1)).alias("trade_count"),
                money(mean("notional_usd")).alias("avg_trade_usd")))
    top = agg.orderBy(F.col("gross_notional_usd").desc(), F.col("counterparty").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("gross_notional_usd").desc(), F.col("counterparty").asc()))
    return top.select(rank.cast("int").alias("rank"), "counterparty", "gross_notional_usd", "trade_count",
                      "avg_trade_usd")


def limits_in_force(credit_limits: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per counterparty, the limit with the latest ``effective_from`` on or before ``as_of``."""
    return (credit_limits.filter(F.col("effective_from") <= F.lit(as_date(as_of)))
            .groupBy("counterparty")
            .agg(F.max_by("limit_usd", "effective_from").alias("limit_usd")))


def counterparty_breaches(trades: DataFrame, credit_limits: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                          default_limit: float = DEFAULT_CREDIT_LIMIT) -> DataFrame:
    """Counterparties whose open gross exceeds the limit in force, or ``default_limit`` if none."""
    gross = counterparty_gross(trades).filter(F.col("counterparty").isNotNull())
    limits = limits_in_force(credit_limits, as_of)
    joined = gross.join(limits, "counterparty", "left")
    limit = F.coalesce(F.col("limit_usd"), F.lit(default_limit).cast("decimal(18,2)")).cast("decimal(18,2)")
    out = (joined.withColumn("limit_is_default", F.col("limit_usd").isNull())
           .withColumn("limit_usd", limit)
           .filter(F.col("gross_exposure_usd") > F.col("limit_usd")))
    util = F.round(F.try_divide(F.col("gross_exposure_usd") * 100, F.col("limit_usd")), 2).cast("double")
    return out.select("counterparty", "gross_exposure_usd", "limit_usd", "limit_is_default",
                      (F.col("gross_exposure_usd") - F.col("limit_usd")).cast(SUM_MONEY).alias("excess_usd"),
                      util.alias("utilisation_pct"))


def exposure_matrix(trades: DataFrame, symbols: tuple[str, ...] = SYMBOLS) -> DataFrame:
    """Net open notional (Buy − Sell) with books as rows and one column per symbol.

    A single aggregate with one conditional sum per symbol, so the pivot needs
    no extra pass to discover its columns.
    """
    net = signed("notional_usd")
    cells = [F.sum(F.when(F.col("symbol") == s, net)).cast(SUM_MONEY).alias(s) for s in symbols]
    total = F.sum(F.when(F.col("symbol").isin(*symbols), net)).cast(SUM_MONEY).alias("total_usd")
    return open_trades(trades).groupBy("book_id").agg(*cells, total).orderBy("book_id")


def top_positions(valued: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest valued positions by abs(MTM); ties by book_id then symbol."""
    order = [F.abs("mtm_value_usd").desc(), F.col("book_id").asc(), F.col("symbol").asc()]
    top = valued.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "book_id", "symbol", "net_quantity", "cost_basis_usd", "spot_price_usd",
                      "mtm_value_usd", "unrealised_pnl")
