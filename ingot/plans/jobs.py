"""Scheduled jobs and their command line.

    python -m ingot.plans.jobs load        --src FEEDS --dest WAREHOUSE [--tables trade_feed,...] [--dry-run] [--reset]
    python -m ingot.plans.jobs seed        --src FEEDS --dest WAREHOUSE
    python -m ingot.plans.jobs daily-risk  --src FEEDS --dest WAREHOUSE --as-of 2024-12-31
    python -m ingot.plans.jobs breaches    --src FEEDS --dest WAREHOUSE --as-of 2024-12-31
    python -m ingot.plans.jobs load-csv    --landing DIR --src FEEDS --dest WAREHOUSE
    python -m ingot.plans.jobs overrides   --src FEEDS --dest WAREHOUSE
    python -m ingot.plans.jobs export      --src FEEDS --dest EXPORTS
    python -m ingot.plans.jobs stream-prices --landing DIR --dest WAREHOUSE [--checkpoint DIR] [--continuous]

``FEEDS`` is a folder of ``<name>.parquet`` landed feeds and reference tables.
Checkpoints go to the cluster's ``spark.checkpoint.dir``; when it is unset a
folder under the destination is used. For load-csv, ``--landing`` holds one folder of CSV files per feed,
such as ``trade_feed``, and ``FEEDS`` the dimension tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.dates import as_date
from ingot.operators import positions
from ingot.plans.session import checkpoint_dir, configure
from ingot.plans.tables import Tables, Warehouse
from ingot.sources.etl import RunOptions, exists, run_etl
from ingot.sources.feeds import FEEDS
from ingot.sources.seed import write_dimensions, write_reference
from ingot.sources.sinks import standard_reports, write_reports


def _write_day(df: DataFrame, path: str) -> None:
    """Replace one snapshot day: the table is partitioned by date and only that day is rewritten."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))


def daily_risk_job(spark: SparkSession, src: str, dest: str, as_of: str | dt.date = positions.DEFAULT_AS_OF
                   ) -> DataFrame:
    """Net positions on ``as_of``, value them, write both snapshots and return desk totals.

    Writes ``dest/position_snapshots`` and ``dest/pnl_snapshots`` (partitioned by
    ``snapshot_date``); running the same day again replaces that day only. The
    positions are checkpointed once, so the trade scan and netting run a single
    time for both snapshots and the totals.
    """
    day = as_date(as_of)
    checkpoint_dir(spark, os.path.join(dest.rstrip("/"), "_checkpoints"))
    t = Tables(spark, src)
    held = positions.net_positions(t.trades, day).checkpoint(eager=True)
    valued = positions.mark_to_market(held, t.prices).checkpoint(eager=True)
    _write_day(held.withColumn("snapshot_date", F.col("as_of_date")), f"{dest.rstrip('/')}/position_snapshots")
    _write_day(valued.withColumn("snapshot_date", F.col("pnl_date")), f"{dest.rstrip('/')}/pnl_snapshots")
    return positions.desk_pnl_totals(valued)


BREACH_KEY = ("breach_date", "breach_type", "book_id", "metal", "counterparty")


def append_new_breaches(spark: SparkSession, breaches: DataFrame, path: str) -> DataFrame:
    """Append the breaches not yet logged for their day; returns the rows appended.

    Rows already in the log match on (breach_date, breach_type, book_id, metal,
    counterparty) with nulls equal, so re-running a day appends nothing.
    """
    fresh = breaches
    if exists(spark, path):
        logged = spark.read.parquet(path).select(*[F.col(c).alias(f"_l_{c}") for c in BREACH_KEY])
        cond = None
        for c in BREACH_KEY:
            term = F.col(c).eqNullSafe(F.col(f"_l_{c}"))
            cond = term if cond is None else cond & term
        fresh = breaches.join(logged, cond, "left_anti")
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


def breach_log_job(spark: SparkSession, src: str, dest: str, as_of: str | dt.date = positions.DEFAULT_AS_OF
                   ) -> DataFrame:
    """Compute the day's limit breaches and append the new ones to ``dest/breach_log``."""
    from ingot.operators.limits import breach_log
    checkpoint_dir(spark, os.path.join(dest.rstrip("/"), "_checkpoints"))
    t = Tables(spark, src)
    day = breach_log(t.trades, t.pnl, t.books, t.credit_limits, as_of)
    return append_new_breaches(spark, day, f"{dest.rstrip('/')}/breach_log")


def seed_job(spark: SparkSession, src: str, dest: str) -> None:
    """Write the dimensions, credit limits and price overrides, so ``dest`` serves every report."""
    checkpoint_dir(spark, os.path.join(dest.rstrip("/"), "_checkpoints"))
    t = Tables(spark, src)
    write_dimensions(t.metals, t.books, dest)
    write_reference({"credit_limits": t.credit_limits, "price_overrides": t.price_overrides}, dest)


def export_job(spark: SparkSession, src: str, dest: str) -> None:
    """Write the standard report set and base tables as CSV and JSON under ``dest``."""
    checkpoint_dir(spark, os.path.join(dest.rstrip("/"), "_checkpoints"))
    write_reports(standard_reports(Tables(spark, src)), dest)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ingot.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    load = sub.add_parser("load")
    load.add_argument("--src", required=True)
    load.add_argument("--dest", required=True)
    load.add_argument("--tables")
    load.add_argument("--dry-run", action="store_true")
    load.add_argument("--reset", action="store_true")
    seed = sub.add_parser("seed")
    seed.add_argument("--src", required=True)
    seed.add_argument("--dest", required=True)
    risk = sub.add_parser("daily-risk")
    risk.add_argument("--src", required=True)
    risk.add_argument("--dest", required=True)
    risk.add_argument("--as-of", default=positions.DEFAULT_AS_OF)
    breaches = sub.add_parser("breaches")
    breaches.add_argument("--src", required=True)
    breaches.add_argument("--dest", required=True)
    breaches.add_argument("--as-of", default=positions.DEFAULT_AS_OF)
    load_csv = sub.add_parser("load-csv")
    load_csv.add_argument("--landing", required=True)
    load_csv.add_argument("--src", required=True)
    load_csv.add_argument("--dest", required=True)
    overrides = sub.add_parser("overrides")
    overrides.add_argument("--src", required=True)
    overrides.add_argument("--dest", required=True)
    cube = sub.add_parser("cube")
    cube.add_argument("--src", required=True)
    cube.add_argument("--dest", required=True)
    export = sub.add_parser("export")
    export.add_argument("--src", required=True)
    export.add_argument("--dest", required=True)
    stream = sub.add_parser("stream-prices")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--dest", required=True)
    stream.add_argument("--checkpoint")
    stream.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"ingot-{args.job}").getOrCreate())
    if args.job == "load":
        tables = tuple(args.tables.split(",")) if args.tables else None
        run_etl(spark, args.src, args.dest, RunOptions(tables, args.dry_run, args.reset)).show(truncate=False)
    elif args.job == "seed":
        seed_job(spark, args.src, args.dest)
    elif args.job == "daily-risk":
        daily_risk_job(spark, args.src, args.dest, args.as_of).show(truncate=False)
    elif args.job == "breaches":
        breach_log_job(spark, args.src, args.dest, args.as_of).show(truncate=False)
    elif args.job == "load-csv":
        from ingot.sources.csv_load import load_csv_warehouse
        t, landing = Tables(spark, args.src), args.landing.rstrip("/")
        folders = {feed: f"{landing}/{feed}" for feed in FEEDS if exists(spark, f"{landing}/{feed}")}
        load_csv_warehouse(spark, folders, t.metals, t.books, args.dest).show(truncate=False)
    elif args.job == "overrides":
        from ingot.plans.restating import store_overrides
        store_overrides(spark, Tables(spark, args.src), args.dest).show(truncate=False)
    elif args.job == "cube":
        from ingot.plans.dashboard import refresh_cube
        refresh_cube(spark, Warehouse(spark, args.src), args.dest).orderBy("report_date").show(truncate=False)
    elif args.job == "export":
        export_job(spark, args.src, args.dest)
    else:
        from ingot.streaming.price_files import start_price_stream
        start_price_stream(spark, args.landing, args.dest, args.checkpoint,
                           available_now=not args.continuous).awaitTermination()


if __name__ == "__main__":
    main()
