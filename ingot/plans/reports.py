"""Every report as a job over a folder of landed feeds and reference tables.

Each function takes a SparkSession and the folder holding ``<name>.parquet``
tables and returns a lazy DataFrame. Loaded tables (trades, price history,
positions, daily PnL) are derived from the feeds with the load rules, so each
plan starts at the parquet scans and Catalyst prunes and pushes down end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.operators import (
    activity,
    attribution,
    cube,
    exposure,
    history,
    limits,
    market,
    measures,
    pnl,
    positions,
    quality,
    realised,
    restatements,
    stats,
)
from ingot.operators import value_at_risk as risk
from ingot.plans.tables import Tables
from ingot.sources import loader
from ingot.sources.feeds import PNL, POSITIONS, PRICES, TRADES
from ingot.sources.seed import seed_dimensions as _seed

AS_OF = "2024-12-31"


def _t(spark: SparkSession, folder: str | Tables) -> Tables:
    """A folder of landed feeds, or tables opened by the caller, such as a ``Warehouse``."""
    return folder if isinstance(folder, Tables) else Tables(spark, folder)


# Loads ---------------------------------------------------------------------------------------

def load_trade_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).trades


def trade_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).trade_load.rejected


def load_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).prices


def load_position_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).positions


def load_pnl_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).pnl


def etl_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    counts = [loader.load_counts(t.load(f.feed)) if t.has(f.feed) else loader.skipped_counts(spark, f)
              for f in (TRADES, PRICES, POSITIONS, PNL)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return loader.run_status(out)


def seed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _seed(t.metals, t.books)


def trade_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.trade_history(_t(spark, folder).trade_load.valid)


# Positions and PnL from trades --------------------------------------------------------------

def net_positions(spark: SparkSession, folder: str) -> DataFrame:
    return positions.net_positions(_t(spark, folder).trades, AS_OF)


def mark_to_market(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return positions.mark_to_market(positions.net_positions(t.trades, AS_OF), t.prices)


def daily_risk_run(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return positions.daily_risk_run(t.trades, t.prices, AS_OF)


def historical_var(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    valued = positions.mark_to_market(positions.net_positions(t.trades, AS_OF), t.prices)
    return risk.historical_var(valued, t.prices)


def var_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return risk.var_backtest(positions.pnl_history(t.trades, t.prices), t.prices)


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    return positions.position_history(_t(spark, folder).trades)


def pnl_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return positions.pnl_history(t.trades, t.prices)


def daily_pnl_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return attribution.daily_pnl_attribution(t.trades, t.prices)


def realised_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return realised.realised_pnl(_t(spark, folder).trades, AS_OF)


def position_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.position_restatements(_t(spark, folder).trade_load.valid)


def restate_overridden_pnl(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return restatements.restated_pnl(t.trades, market.apply_price_overrides(t.prices, t.price_overrides))


def position_breaks(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return positions.position_breaks(t.positions, t.trades)


def top_positions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    valued = positions.mark_to_market(positions.net_positions(t.trades, AS_OF), t.prices)
    return exposure.top_positions(valued, 5)


# Exposure -----------------------------------------------------------------------------------

def open_exposure(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return exposure.open_exposure(t.trades, t.metals)


def book_concentration(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return exposure.book_concentration(t.trades, t.books)


def settlement_ladder(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.settlement_ladder(_t(spark, folder).trades, AS_OF)


def counterparty_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.counterparty_exposure(_t(spark, folder).trades)


def long_short_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return exposure.long_short_imbalance(t.trades, t.metals)


def active_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.active_exposure(_t(spark, folder).trades)


def concentration_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.concentration_tiers(_t(spark, folder).trades)


def exposure_flags(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.exposure_flags(_t(spark, folder).trades)


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.top_counterparties(_t(spark, folder).trades, 5)


def counterparty_breaches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return exposure.counterparty_breaches(t.trades, t.credit_limits, AS_OF)


def exposure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.exposure_matrix(_t(spark, folder).trades)


def breach_log(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return limits.breach_log(t.trades, t.pnl, t.books, t.credit_limits, AS_OF)


# Trade activity -----------------------------------------------------------------------------

def trade_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return activity.trade_activity(t.trades, t.metals)


def trader_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return activity.trader_scorecard(_t(spark, folder).trades)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.monthly_activity(_t(spark, folder).trades)


def trade_blotter(spark: SparkSession, folder: str) -> DataFrame:
    return activity.trade_blotter(_t(spark, folder).trades)


def slice_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    rows = activity.slice_facts(t.trades, "trade_date", t.metals)
    return rows.select("trade_id", "trade_date", "desk", "book_id", "symbol", "status", "notional_usd")


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return cube.dashboard_cube(t.trades, t.pnl, t.metals)


# Snapshot PnL -------------------------------------------------------------------------------

def latest_pnl(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pnl.latest_pnl(t.pnl, t.books, t.metals)


def pnl_explained(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.pnl_explained(_t(spark, folder).pnl)


def desk_pnl_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pnl.desk_pnl_rollup(t.pnl, t.books)


def metal_pnl_contribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return pnl.metal_pnl_contribution(t.pnl, t.metals)


def pnl_by_desk(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.pnl_by_desk(_t(spark, folder).pnl)


def pnl_by_metal(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.pnl_by_metal(_t(spark, folder).pnl)


def win_loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.win_loss_ratio(_t(spark, folder).pnl)


def pnl_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.pnl_subtotals(_t(spark, folder).pnl)


def spot_shock(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.spot_shock(_t(spark, folder).pnl)


def pnl_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.pnl_breaches(_t(spark, folder).pnl)


# Market data --------------------------------------------------------------------------------

def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    return market.log_returns(_t(spark, folder).prices)


def realised_volatility(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return market.realised_volatility(t.prices, t.metals)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return market.rolling_volatility(_t(spark, folder).prices)


def volatility_summary(spark: SparkSession, folder: str) -> DataFrame:
    return market.volatility_summary(_t(spark, folder).prices)


def price_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_moving_average(_t(spark, folder).prices)


def spot_moves(spark: SparkSession, folder: str) -> DataFrame:
    return market.spot_moves(_t(spark, folder).prices)


def price_range(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_range(_t(spark, folder).prices)


def apply_price_overrides(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return market.apply_price_overrides(t.prices, t.price_overrides)


def price_override_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return market.override_audit(t.prices, t.price_overrides)


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return stats.return_correlation(_t(spark, folder).prices)


def return_correlation_complete(spark: SparkSession, folder: str) -> DataFrame:
    return stats.return_correlation_complete(_t(spark, folder).prices)


def normality_tests(spark: SparkSession, folder: str) -> DataFrame:
    return stats.normality_tests(_t(spark, folder).prices)


# Dashboard measures -------------------------------------------------------------------------

def pnl_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.pnl_kpis(_t(spark, folder).pnl)


def daily_pnl_change(spark: SparkSession, folder: str) -> DataFrame:
    return measures.daily_pnl_change(_t(spark, folder).pnl)


def position_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.position_kpis(_t(spark, folder).positions)


def pnl_period_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return measures.pnl_period_to_date(_t(spark, folder).pnl)


def rolling_avg_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return measures.rolling_avg_pnl(_t(spark, folder).pnl)


def pnl_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.pnl_trend(_t(spark, folder).pnl)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return measures.daily_summary(t.pnl, t.positions, market.spot_moves(t.prices))


def exposure_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.exposure_kpis(_t(spark, folder).trades)


def trade_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.trade_kpis(_t(spark, folder).trades)


def trade_count_mom(spark: SparkSession, folder: str) -> DataFrame:
    return measures.trade_count_mom(_t(spark, folder).trades, AS_OF)


def book_share(spark: SparkSession, folder: str) -> DataFrame:
    return measures.book_share(_t(spark, folder).trades)


def leading_counterparty(spark: SparkSession, folder: str) -> DataFrame:
    return measures.leading_counterparty(_t(spark, folder).trades)


# Data quality -------------------------------------------------------------------------------

def backdated_settlements(spark: SparkSession, folder: str) -> DataFrame:
    return quality.backdated_settlements(_t(spark, folder).raw("trade_feed"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.null_profile({f.feed: loader.lenient_load(t.raw(f.feed), f)
                                 for f in (TRADES, PRICES, POSITIONS, PNL)})


def pnl_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pnl_reconciliation(_t(spark, folder).pnl)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    tables = {"trades": t.trades, "price_history": t.prices, "positions": t.positions, "pnl_daily": t.pnl}
    return quality.constraint_violations(tables, t.metals, t.books)


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    counts = loader.load_counts(t.trade_load)
    rate = loader.run_status(counts).select("rejection_rate").scalar()
    return quality.verify_load(t.trades, t.prices, t.positions, t.pnl, t.metals,
                               quality.pnl_reconciliation(t.pnl), rate)


def repair_vendor_trades(spark: SparkSession, folder: str) -> DataFrame:
    repaired = quality.repair_vendor_trades(_t(spark, folder).raw("trade_feed"))
    return repaired.select("source_file", "line_no", "trade_id", "trade_date", "settlement_date", "symbol",
                           "buy_sell", "trade_type", "quantity", "notional_usd")


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    from ingot.sources.sinks import report_records, standard_reports
    return report_records(standard_reports(_t(spark, folder)))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "DataFrame", "SparkSession", "F", "Tables", "loader", "PNL", "POSITIONS", "PRICES", "TRADES", "AS_OF",
    "activity", "exposure", "limits", "market", "measures", "pnl", "positions", "quality", "stats", "annotations"}]
