"""Each report moves the trade lines once, by trade, and only the columns that it reads."""

from __future__ import annotations

import re

import pytest

from ingot.operators.anomalies import price_anomalies
from ingot.plans import reports
from ingot.plans.tables import Tables
from ingot.sources.loader import load_counts


def plan_of(df) -> str:
    """The physical plan: the final one once ``df`` has run."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def trade_shuffles(plan: str) -> int:
    return len(re.findall(r"^[^\n,]*\bExchange hashpartitioning\(trade_id", plan, re.M))


def trade_price_anomalies(spark, folder):
    return price_anomalies(Tables(spark, folder).trades, "2024-07-01")


REPORTS = (
    "pnl_history",
    "position_history",
    "position_breaks",
    "trade_price_anomalies",
    "constraint_violations",
    "var_backtest",
    "realised_pnl",
    "monthly_activity",
    "exposure_kpis",
    "trade_kpis",
    "trader_scorecard",
    "open_exposure",
    "settlement_ladder",
    "book_concentration",
    "book_share",
    "exposure_matrix",
    "trade_count_mom",
    "leading_counterparty",
)


@pytest.mark.parametrize("report", REPORTS)
def test_trade_lines_are_shuffled_by_trade_alone(spark, odd_dir, report):
    query = getattr(reports, report, None) or globals()[report]
    plan = plan_of(query(spark, odd_dir))
    assert trade_shuffles(plan) >= 1
    assert "hashpartitioning(source_file" not in plan


def test_a_position_history_reads_the_trades_once(spark, odd_dir):
    assert plan_of(reports.position_history(spark, odd_dir)).count("FileScan") == 1


def test_the_breach_log_shuffles_the_trades_once(spark, odd_dir):
    found = reports.breach_log(spark, odd_dir)
    found.collect()
    assert trade_shuffles(plan_of(found)) == 1


def test_realised_profit_shuffles_the_trades_by_id_once(spark, odd_dir):
    found = reports.realised_pnl(spark, odd_dir)
    found.collect()
    assert len(set(re.findall(r"Exchange hashpartitioning\(trade_id#.*plan_id=(\d+)", plan_of(found)))) == 1


def test_an_export_loads_the_trades_once(spark, odd_dir):
    exported = reports.export_reports(spark, odd_dir)
    assert trade_shuffles(plan_of(exported)) == 0
    assert exported.filter("report = 'trades'").count() == reports.load_trade_feed(spark, odd_dir).count()
