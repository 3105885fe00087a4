"""Shape of the physical plans: trade-level work stays in the JVM and joins to dimensions broadcast."""

from __future__ import annotations

import pytest

from ingot.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

TRADE_REPORTS = ("load_trade_feed", "trade_rejections", "net_positions", "mark_to_market", "daily_risk_run",
                 "position_history", "open_exposure", "book_concentration", "settlement_ladder",
                 "counterparty_exposure", "counterparty_breaches", "trade_activity", "trader_scorecard",
                 "trade_blotter", "exposure_kpis", "leading_counterparty", "breach_log", "verify_load")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TRADE_REPORTS)
def test_trade_reports_run_no_python(spark, sf_small, name):
    plan = _plan(getattr(reports, name)(spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_python_steps_see_only_aggregated_rows(spark, sf_small):
    plan = _plan(reports.return_correlation_complete(spark, sf_small))
    assert "ArrowEvalPython" in plan
    python_part = plan[plan.index("ArrowEvalPython"):]
    assert "HashAggregate" in python_part


def test_metal_dimension_join_is_broadcast(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.open_exposure(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan


def test_feed_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(reports.log_returns(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "price_date" in scan and "spot_price" in scan
