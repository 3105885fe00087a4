"""Dashboard measures at any grain.

Each measure takes an already filtered input (the dashboard's slicers) and a
``by`` list of grouping columns; an empty list gives one row over the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.dates import as_date
from ingot.functions.numeric import SUM_MONEY, SUM_QUANTITY, WIDE_MONEY, ratio, sum_if
from ingot.operators.common import active_trades, as_list, is_buy, is_sell, null_safe_join, open_trades

DEFAULT_AS_OF = "2024-12-31"


def _zero(t: str = SUM_MONEY) -> Column:
    return F.lit(0).cast(t)


def pnl_display(pnl: Column) -> Column:
    """$1.24M at or above a million, $842.0K at or above a thousand, else 2 dp; negatives in parentheses."""
    a = F.abs(pnl)
    def fixed(c: Column, dp: int) -> Column:
        return F.round(c, dp).cast(f"decimal(38,{dp})").cast("string")

    text = (F.when(a >= 1_000_000, F.concat(fixed(a / 1_000_000, 2), F.lit("M")))
            .when(a >= 1_000, F.concat(fixed(a / 1_000, 1), F.lit("K")))
            .otherwise(fixed(a, 2)))
    dollars = F.concat(F.lit("$"), text)
    return F.when(pnl < 0, F.concat(F.lit("("), dollars, F.lit(")"))).otherwise(dollars)


def pnl_kpis(pnl: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """PnL totals, portfolio PnL percent, desk PnL, winners, losers, win rate and display text."""
    keys = as_list(by)
    if "desk" in keys:
        raise ValueError("desk measures are computed per desk already; group by other columns")
    p = F.col("unrealised_pnl")
    agg = pnl.groupBy(*keys).agg(
        F.sum(p).cast(SUM_MONEY).alias("total_pnl_usd"),
        F.sum("mtm_value_usd").cast(SUM_MONEY).alias("total_mtm_usd"),
        F.sum("cost_basis_usd").cast(SUM_MONEY).alias("total_cost_usd"),
        sum_if(F.col("desk") == "Precious Metals", p).cast(SUM_MONEY).alias("precious_pnl_usd"),
        sum_if(F.col("desk") == "Base Metals", p).cast(SUM_MONEY).alias("base_pnl_usd"),
        F.count_if(p > 0).alias("winning_positions"),
        F.count_if(p < 0).alias("losing_positions"))
    pct = F.coalesce(ratio(F.col("total_pnl_usd") * 100, F.abs("total_cost_usd")).cast("double"), F.lit(0.0))
    decided = F.col("winning_positions") + F.col("losing_positions")
    win = F.coalesce(ratio(F.col("winning_positions") * 100, decided).cast("double"), F.lit(0.0))
    return agg.select(
        *keys, "total_pnl_usd", "total_mtm_usd", "total_cost_usd", pct.alias("portfolio_pnl_pct"),
        "precious_pnl_usd", "base_pnl_usd", "winning_positions", "losing_positions", win.alias("win_rate_pct"),
        pnl_display(F.col("total_pnl_usd")).alias("pnl_display"),
        F.when(F.col("total_pnl_usd") >= 0, 1).otherwise(-1).cast("int").alias("pnl_colour"))


def daily_totals(pnl: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Sum of PnL per group and snapshot date."""
    return (pnl.groupBy(*as_list(by), "pnl_date")
            .agg(F.sum("unrealised_pnl").cast(SUM_MONEY).alias("daily_pnl_usd")))


def change_label(change: Column) -> Column:
    """'▲ $1,234.50' for a change ≥ 0, '▼ $1,234.50' below; the absolute value, half-up to cents."""
    amount = F.concat(F.lit("$"), F.format_number(F.round(F.abs(change), 2), 2))
    return F.concat(F.when(change >= 0, F.lit("▲ ")).otherwise(F.lit("▼ ")), amount)


def daily_pnl_change(pnl: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """PnL on each group's last date against its previous date present."""
    keys = as_list(by)
    daily = daily_totals(pnl, keys)
    w = Window.partitionBy(*keys).orderBy("pnl_date")
    last = (daily.withColumn("pnl_yesterday", F.lag("daily_pnl_usd").over(w))
            .groupBy(*keys).agg(F.max_by(F.struct("pnl_date", "daily_pnl_usd", "pnl_yesterday"), "pnl_date")
                                .alias("_l")))
    today, yest = F.col("_l.daily_pnl_usd"), F.col("_l.pnl_yesterday")
    change = (today - yest).cast(SUM_MONEY)
    out = last.select(*keys, F.col("_l.pnl_date").alias("last_date"), today.alias("pnl_today"),
                      yest.alias("pnl_yesterday"), change.alias("daily_change"))
    pct = F.coalesce(ratio(F.col("daily_change") * 100, F.abs("pnl_yesterday")).cast("double"), F.lit(0.0))
    return out.withColumn("daily_change_pct", pct).withColumn("change_label", change_label(F.col("daily_change")))


def position_kpis(positions: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Open (not Flat), long and short position counts and net quantity."""
    keys = as_list(by)
    ls = F.col("long_short")
    return positions.groupBy(*keys).agg(
        F.count_if(ls != "Flat").alias("open_positions"),
        F.sum("net_quantity").cast(SUM_QUANTITY).alias("net_quantity"),
        F.count_if(ls == "Long").alias("long_positions"),
        F.count_if(ls == "Short").alias("short_positions"))


def exposure_kpis(trades: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Open gross long, gross short and net exposure; an empty group gives 0."""
    keys = as_list(by)
    agg = open_trades(trades).groupBy(*keys).agg(
        F.coalesce(sum_if(is_buy(), F.col("notional_usd")), _zero()).cast(SUM_MONEY).alias("gross_long_usd"),
        F.coalesce(sum_if(is_sell(), F.col("notional_usd")), _zero()).cast(SUM_MONEY).alias("gross_short_usd"))
    return agg.withColumn("net_exposure_usd", (F.col("gross_long_usd") - F.col("gross_short_usd")).cast(SUM_MONEY))


def trade_kpis(trades: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Active trade count, total and average notional (over all rows) and the largest trade."""
    keys = as_list(by)
    agg = active_trades(trades).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_trade_count"),
        F.coalesce(F.sum("notional_usd"), _zero()).cast(SUM_MONEY).alias("total_notional_usd"),
        F.max("notional_usd").alias("largest_trade_usd"))
    avg = F.coalesce(ratio(F.col("total_notional_usd"), F.col("active_trade_count")).cast("double"), F.lit(0.0))
    return agg.select(*keys, "active_trade_count", "total_notional_usd", avg.alias("avg_trade_usd"),
                      "largest_trade_usd")


def trade_count_mom(trades: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                    by: Sequence[str] | None = None) -> DataFrame:
    """Non-cancelled trades this month to date against the same days of the previous month.

    The prior period runs from the first of the previous month to the same day
    number, capped at that month's last day (``add_months`` caps it).
    """
    keys = as_list(by)
    d = F.lit(as_date(as_of))
    this_start, prior_start, prior_end = F.trunc(d, "month"), F.add_months(F.trunc(d, "month"), -1), F.add_months(d, -1)
    td = F.col("trade_date")
    rows = active_trades(trades).filter((td >= prior_start) & (td <= d))
    agg = rows.groupBy(*keys).agg(
        F.count_if((td >= this_start) & (td <= d)).alias("trades_this_month"),
        F.count_if((td >= prior_start) & (td <= prior_end)).alias("trades_prior_period"))
    return agg.withColumn("mom_change", F.col("trades_this_month") - F.col("trades_prior_period"))


def book_share(trades: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Each book's share of open notional within its group, flagged HIGH above 40 and MEDIUM above 25."""
    keys = as_list(by)
    agg = (open_trades(trades).groupBy(*keys, "book_id")
           .agg(F.sum("notional_usd").cast(SUM_MONEY).alias("book_notional_usd")))
    total = F.sum("book_notional_usd").over(Window.partitionBy(*keys))
    pct = F.coalesce(ratio(F.col("book_notional_usd") * 100, total).cast("double"), F.lit(0.0))
    out = agg.withColumn("book_concentration_pct", pct)
    flag = (F.when(F.col("book_concentration_pct") > 40, "HIGH")
            .when(F.col("book_concentration_pct") > 25, "MEDIUM").otherwise("NORMAL"))
    return out.withColumn("concentration_flag", flag)


def leading_counterparty(trades: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """The counterparty with the largest open gross exposure in each group; ties keep every leader.

    The group maxima are a second aggregate over the per-counterparty totals and
    are joined back on (group, gross), so no window gathers a group in one task.
    """
    keys = as_list(by)
    agg = (open_trades(trades).filter(F.col("counterparty").isNotNull())
           .groupBy(*keys, "counterparty")
           .agg(F.sum("notional_usd").cast(SUM_MONEY).alias("gross_exposure_usd")))
    best = agg.groupBy(*keys).agg(F.max("gross_exposure_usd").alias("gross_exposure_usd"))
    return null_safe_join(agg, best, [*keys, "gross_exposure_usd"], "left_semi").select(
        *keys, "counterparty", "gross_exposure_usd")


def pnl_period_to_date(pnl: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Year, quarter and month to date sums of the daily PnL totals (snapshot levels added across dates)."""
    keys = as_list(by)
    daily = daily_totals(pnl, keys)
    d = F.col("pnl_date")

    def to_date(*period: Column) -> Column:
        w = (Window.partitionBy(*keys, *period).orderBy("pnl_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return F.sum("daily_pnl_usd").over(w).cast(WIDE_MONEY)

    return daily.select(*keys, "pnl_date", "daily_pnl_usd",
                        to_date(F.year(d)).alias("pnl_ytd"),
                        to_date(F.year(d), F.quarter(d)).alias("pnl_qtd"),
                        to_date(F.year(d), F.month(d)).alias("pnl_mtd"))


def rolling_avg_pnl(pnl: DataFrame, by: Sequence[str] | None = None, days: int = 30) -> DataFrame:
    """Mean of the daily totals on the dates present within ``days`` calendar days ending on each date."""
    keys = as_list(by)
    daily = daily_totals(pnl, keys).withColumn("_day", F.unix_date("pnl_date"))
    w = Window.partitionBy(*keys).orderBy("_day").rangeBetween(1 - days, 0)
    return daily.select(*keys, "pnl_date", "daily_pnl_usd",
                        F.avg("daily_pnl_usd").over(w).cast("double").alias("rolling_avg_pnl_usd"))


def pnl_trend(pnl: DataFrame, days: int = 30, by: str | None = None) -> DataFrame:
    """Daily total PnL over the ``days`` calendar days ending on the latest date, overall or per symbol."""
    if by not in (None, "symbol"):
        raise ValueError("pnl_trend groups by nothing or by symbol")
    latest = pnl.agg(F.max("pnl_date")).scalar()
    rows = pnl.filter(F.col("pnl_date") > F.date_sub(latest, days))
    sym = F.col("symbol") if by else F.lit(None).cast("string")
    return (rows.groupBy("pnl_date", sym.alias("symbol"))
            .agg(F.sum("unrealised_pnl").cast(SUM_MONEY).alias("total_pnl_usd"))
            .orderBy("pnl_date", "symbol"))


def daily_summary(pnl: DataFrame, positions: DataFrame, moves: DataFrame,
                  as_of: str | dt.date | None = None) -> DataFrame:
    """One row for the day: firm and desk PnL, open positions and the largest one-day spot move.

    Each figure is an aggregate of its own table, combined as scalar subqueries
    over the one-row PnL aggregate.
    """
    day = F.lit(as_date(as_of)) if as_of is not None else pnl.agg(F.max("pnl_date")).scalar()
    p = F.col("unrealised_pnl")
    open_count = (positions.filter((F.col("as_of_date") == day) & (F.col("long_short") != "Flat"))
                  .agg(F.count(F.lit(1))).scalar())
    top = moves.agg(F.min_by(F.struct("symbol", "spot_move_pct"),
                             F.struct(-F.abs("spot_move_pct"), F.col("symbol"))).alias("_t"))
    return (pnl.filter(F.col("pnl_date") == day)
            .agg(F.sum(p).cast(SUM_MONEY).alias("total_pnl_usd"),
                 sum_if(F.col("desk") == "Precious Metals", p).cast(SUM_MONEY).alias("precious_pnl_usd"),
                 sum_if(F.col("desk") == "Base Metals", p).cast(SUM_MONEY).alias("base_pnl_usd"))
            .select(day.alias("as_of_date"), "total_pnl_usd", "precious_pnl_usd", "base_pnl_usd",
                    open_count.alias("open_positions"),
                    top.select("_t.symbol").scalar().alias("top_mover_symbol"),
                    top.select("_t.spot_move_pct").scalar().alias("top_move_pct")))
