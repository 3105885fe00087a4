"""Keeping the stored dashboard cube current after each load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.dates import month_key
from ingot.operators.cube import CUBE_COLUMNS, FINEST, cube_cells, roll_up
from ingot.plans.session import checkpoint_dir
from ingot.plans.tables import Tables
from ingot.sources.etl import exists

MONTH = "report_month"


def read_cube(spark: SparkSession, dest: str) -> DataFrame:
    """The stored cube's rows."""
    return spark.read.parquet(f"{dest.rstrip('/')}/dashboard_cube").filter("report_date IS NOT NULL").select(*CUBE_COLUMNS)


def refresh_cube(spark: SparkSession, tables: Tables, dest: str) -> DataFrame:
    """Bring ``dest/dashboard_cube`` up to date with the loaded tables; returns the dates that changed.

    The tables are summed to the cube's finest rows and compared with the stored ones, so new, amended,
    moved and cancelled facts all show, however they were loaded. Only months with a changed date are
    written again; their other dates keep their stored rows. Without a change nothing is written. A
    month left without facts keeps one row without a date, which ``read_cube`` leaves out.
    """
    dest = dest.rstrip("/")
    path = f"{dest}/dashboard_cube"
    checkpoint_dir(spark, os.path.join(dest, "_checkpoints"))
    cells = cube_cells(tables.trades, tables.pnl, tables.metals).checkpoint()
    stored = read_cube(spark, dest) if exists(spark, path) else cells.limit(0)
    finest = stored.filter(F.col("sliced_by") == FINEST)
    both = cells.withColumn("_n", F.lit(1)).union(finest.withColumn("_n", F.lit(-1)))
    changed = (both.groupBy(*CUBE_COLUMNS).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
               .select("report_date").distinct().checkpoint())
    months = changed.select(month_key(F.col("report_date")).alias(MONTH)).distinct()
    touched = [r[0] for r in months.collect()]  # as many as the loads span months
    if touched:
        kept = stored.filter(month_key(F.col("report_date")).isin(touched)).join(changed, "report_date", "left_anti")
        rows = kept.select(*CUBE_COLUMNS).unionByName(roll_up(cells.join(changed, "report_date", "left_semi")))
        rows = rows.withColumn(MONTH, month_key(F.col("report_date"))).checkpoint()
        emptied = months.join(rows, MONTH, "left_anti")
        (rows.unionByName(emptied, allowMissingColumns=True).repartition(MONTH).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))
    return changed
