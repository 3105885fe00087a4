"""The daily breach log: every limit breach of the day in one table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.functions.dates import as_date
from ingot.functions.numeric import ratio
from ingot.operators.exposure import (
    DEFAULT_AS_OF, DEFAULT_CREDIT_LIMIT, HIGH_BOOK_SHARE, _book_shares, concentration_tiers,
    counterparty_breaches,
)
from ingot.operators.pnl import pnl_breaches

BREACH_COLUMNS = ("breach_date", "breach_type", "book_id", "metal", "counterparty", "value", "limit_value",
                  "status")


def _record(df: DataFrame, day: dt.date, kind: str, value, limit, book=None, metal=None, cpty=None) -> DataFrame:
    def opt(c):
        return F.col(c) if c else F.lit(None).cast("string")
    return df.select(F.lit(day).alias("breach_date"), F.lit(kind).alias("breach_type"),
                     opt(book).alias("book_id"), opt(metal).alias("metal"), opt(cpty).alias("counterparty"),
                     value.cast("double").alias("value"), limit.cast("double").alias("limit_value"),
                     F.lit("Open").alias("status"))


def _notional_totals(trades: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Notional per book, per metal and per counterparty, each by status and side, from one pass over the trades.

    Sums of these are those of the trades, so every exposure report without counts can read them.
    """
    common, of = ["status", "buy_sell"], (["book_id"], ["metal", "symbol"], ["counterparty"])
    totals = trades.groupingSets([[*common, *keys] for keys in of], *common, *[k for keys in of for k in keys]).agg(
        F.sum("notional_usd").alias("notional_usd"), *[F.grouping(keys[0]).alias(f"_no_{keys[0]}") for keys in of])
    book, metal, counterparty = (totals.filter(f"_no_{keys[0]} = 0").select(*common, *keys, "notional_usd") for keys in of)
    return book, metal, counterparty


def breach_log(trades: DataFrame, pnl: DataFrame, books: DataFrame, credit_limits: DataFrame,
               as_of: str | dt.date = DEFAULT_AS_OF, metal_threshold: float = 0.40, pnl_pct: float = 10.0,
               default_limit: float = DEFAULT_CREDIT_LIMIT) -> DataFrame:
    """Union of the day's book concentration, metal tier, PnL-versus-cost and counterparty breaches."""
    day = as_date(as_of)
    by_book, by_metal, by_counterparty = _notional_totals(trades)
    shares = _book_shares(by_book, books).filter(F.col("_share") > HIGH_BOOK_SHARE)
    tiers = concentration_tiers(by_metal, metal_threshold).filter("breach")
    pnls = pnl_breaches(pnl, pnl_pct).withColumn(
        "_pct", ratio(F.col("unrealised_pnl") * 100, F.abs("cost_basis_usd")))
    cpty = counterparty_breaches(by_counterparty, credit_limits, as_of, default_limit)
    return (_record(shares, day, "BOOK_CONCENTRATION", F.col("_share"), F.lit(HIGH_BOOK_SHARE), book="book_id")
            .unionByName(_record(tiers, day, "METAL_CONCENTRATION", F.col("concentration"),
                                 F.lit(metal_threshold), metal="symbol"))
            .unionByName(_record(pnls, day, "PNL_VS_COST", F.col("_pct"), F.lit(pnl_pct), book="book_id",
                                 metal="symbol"))
            .unionByName(_record(cpty, day, "COUNTERPARTY_LIMIT", F.col("gross_exposure_usd"),
                                 F.col("limit_usd"), cpty="counterparty")))
