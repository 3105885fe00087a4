"""Shared scopes and helpers for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.sources.feeds import CANCELLED, LIVE_STATUSES, OPEN_STATUSES


def open_trades(trades: DataFrame) -> DataFrame:
    """Trades still to settle: Confirmed or Pending."""
    return trades.filter(F.col("status").isin(*OPEN_STATUSES))


def active_trades(trades: DataFrame) -> DataFrame:
    """Every trade that is not Cancelled."""
    return trades.filter(F.col("status") != CANCELLED)


def live_trades(trades: DataFrame) -> DataFrame:
    """Confirmed, Pending or Settled trades."""
    return trades.filter(F.col("status").isin(*LIVE_STATUSES))


def is_buy() -> Column:
    return F.col("buy_sell") == "Buy"


def is_sell() -> Column:
    return F.col("buy_sell") == "Sell"


def signed(c: str | Column) -> Column:
    """The value with Buy as + and every other side as −; the type is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_buy(), col).otherwise(-col)


def latest_rows(df: DataFrame, date_col: str) -> DataFrame:
    """Rows at the table-wide latest date (not each key's latest)."""
    return df.filter(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the right copies of the keys are dropped."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def as_list(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)
