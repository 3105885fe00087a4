"""The load job and the daily risk job: idempotent writes, dry runs and audit rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ingot.plans import reports
from ingot.plans.jobs import daily_risk_job
from ingot.plans.session import JOB_CONF, configure
from ingot.plans.tables import Tables


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_risk_job_writes_one_day_and_reruns_cleanly(spark, sf_small):
    dest = _fresh("risk")
    totals = daily_risk_job(spark, sf_small, dest, "2024-12-31")
    assert _same(totals, reports.daily_risk_run(spark, sf_small))
    daily_risk_job(spark, sf_small, dest, "2024-12-30")
    daily_risk_job(spark, sf_small, dest, "2024-12-31")
    snaps = spark.read.parquet(f"{dest}/pnl_snapshots")
    assert snaps.select("snapshot_date").distinct().count() == 2
    assert snaps.filter(F.col("snapshot_date") == "2024-12-31").count() == \
        reports.mark_to_market(spark, sf_small).count()


def test_breach_log_appends_each_breach_once(spark, sf_small):
    from ingot.plans.jobs import breach_log_job
    dest = _fresh("breaches")
    first = breach_log_job(spark, sf_small, dest, "2024-12-31").count()
    again = breach_log_job(spark, sf_small, dest, "2024-12-31").count()
    logged = spark.read.parquet(f"{dest}/breach_log")
    assert again == 0 and logged.count() == first
    assert _same(logged, reports.breach_log(spark, sf_small))


def test_storing_overrides_rewrites_only_their_months(spark, odd_dir, job_settings):
    from ingot.plans.restating import store_overrides

    dest, given = _fresh("overrides"), Tables(spark, odd_dir)
    restated = store_overrides(spark, given, dest)
    assert _same(restated, reports.restate_overridden_pnl(spark, odd_dir))
    tables = {name: spark.read.parquet(f"{dest}/{name}").cache() for name in
              ("adjusted_prices", "price_override_log", "pnl_history")}
    assert _same(tables["adjusted_prices"].drop("snapshot_month"), reports.apply_price_overrides(spark, odd_dir))
    assert _same(tables["price_override_log"], reports.price_override_audit(spark, odd_dir))
    key = ["pnl_date", "book_id", "desk", "metal", "symbol", "unit"]
    stored, vendor = tables["pnl_history"].drop("snapshot_month"), reports.pnl_history(spark, odd_dir)
    changed = stored.exceptAll(vendor.select(stored.columns))
    want = restated.filter("vendor_price <> override_price and weekday(pnl_date) < 5")
    assert stored.count() == vendor.count() and want.count() > 0
    assert _same(changed.select(*key, "unrealised_pnl"), want.select(*key, "restated_pnl_usd"))
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{dest}/pnl_history/*/*.parquet")}
    store_overrides(spark, given, dest)
    assert files == {f: os.path.getmtime(f) for f in glob.glob(f"{dest}/pnl_history/*/*.parquet")}
    assert spark.read.parquet(f"{dest}/price_override_log").count() == tables["price_override_log"].count()


@pytest.fixture
def job_settings(spark):
    """The session settings of the real jobs, put back afterwards."""
    before = {k: spark.conf.get(k, None) for k in JOB_CONF}
    configure(spark)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_export_writes_every_report_as_csv_and_json(spark, odd_dir):
    from ingot.plans.jobs import export_job
    from ingot.sources.sinks import report_records, standard_reports
    dest = _fresh("export")
    export_job(spark, odd_dir, dest)
    reports_set = standard_reports(Tables(spark, odd_dir))
    for name, df in reports_set.items():
        csv = spark.read.option("header", True).csv(f"{dest}/csv/{name}")
        assert csv.columns == df.columns and csv.count() == df.count(), name
        assert spark.read.json(f"{dest}/json/{name}").count() == df.count(), name
    records = report_records(reports_set)
    assert records.count() == sum(df.count() for df in reports_set.values())


def test_cube_refresh_rewrites_only_what_a_load_touched(spark):
    from types import SimpleNamespace

    from ingot.operators.cube import dashboard_cube
    from ingot.plans.dashboard import read_cube, refresh_cube
    dest = _fresh("cube")
    metals = spark.createDataFrame([("XAU", "Precious")], "symbol string, asset_class string")
    pnl = spark.createDataFrame([("2024-03-15", "B", None, "XAU", 5), ("2024-03-18", "B", "D", "HG", -2)],
                                "d string, book_id string, desk string, symbol string, p int").selectExpr(
        "cast(d as date) pnl_date", "book_id", "desk", "symbol", "cast(p as decimal(18,2)) unrealised_pnl",
        "cast(p as decimal(18,2)) mtm_value_usd", "cast(null as decimal(18,2)) cost_basis_usd")

    def refresh(*rows):
        trades = spark.createDataFrame(list(rows), "d string, status string, buy_sell string, n int").selectExpr(
            "cast(d as date) trade_date", "'B' book_id", "'D' desk", "'XAU' symbol", "status", "buy_sell",
            "cast(n as decimal(18,2)) notional_usd")
        days = {str(r[0]) for r in refresh_cube(spark, SimpleNamespace(trades=trades, pnl=pnl, metals=metals), dest).collect()}
        stored, want = read_cube(spark, dest).collect(), dashboard_cube(trades, pnl, metals).collect()
        assert sorted(map(str, stored)) == sorted(map(str, want))
        return days, {f: os.path.getmtime(f) for f in glob.glob(f"{dest}/dashboard_cube/*/*.parquet")}

    march = [("2024-03-15", "Confirmed", "Buy", 10), ("2024-03-15", "Cancelled", "Sell", 4)]
    april = ("2024-04-02", "Pending", "Sell", 7)
    days, first = refresh(*march, april)
    assert days == {"2024-03-15", "2024-03-18", "2024-04-02"}
    days, again = refresh(*march, april)
    assert days == set() and again == first
    days, later = refresh(*march, ("2024-05-01", "Pending", "Sell", 7))  # April has no facts left
    assert days == {"2024-04-02", "2024-05-01"}
    assert {f for f in first if "2024-03" in f} <= set(later)
