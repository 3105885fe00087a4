"""Storing approved price overrides: adjusted prices, their audit trail and the restated PnL history."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.dates import month_key
from ingot.operators import market, positions
from ingot.operators.restatements import restated_pnl
from ingot.plans.session import checkpoint_dir
from ingot.plans.tables import Tables
from ingot.sources.etl import exists

MONTH = "snapshot_month"


def _replace_months(rows: DataFrame, path: str) -> None:
    """Write whole months; the others stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def write_pnl_history(tables: Tables, dest: str, start: str | dt.date = positions.HISTORY_START,
                      end: str | dt.date = positions.DEFAULT_AS_OF) -> None:
    """Write every weekday's valued positions to ``dest/pnl_history``, partitioned by month."""
    valued = positions.pnl_history(tables.trades, tables.prices, start, end)
    _replace_months(valued.withColumn(MONTH, month_key(F.col("pnl_date"))), f"{dest.rstrip('/')}/pnl_history")


def store_overrides(spark: SparkSession, tables: Tables, dest: str) -> DataFrame:
    """Apply the approved price overrides to the tables under ``dest``; returns the restated PnL.

    - ``adjusted_prices``: the price history with the overrides applied;
    - ``price_override_log``: one audit row per applied override, appended once;
    - ``pnl_history``: rows of an overridden metal and day are valued at the new price. It is written
      first if absent. Only months with a row whose price changes are rewritten, from checkpointed
      data, so running this again changes nothing.
    """
    dest = dest.rstrip("/")
    checkpoint_dir(spark, os.path.join(dest, "_checkpoints"))
    adjusted = market.apply_price_overrides(tables.prices, tables.price_overrides).checkpoint()
    _replace_months(adjusted.withColumn(MONTH, month_key(F.col("price_date"))), f"{dest}/adjusted_prices")

    audit, log = market.override_audit(tables.prices, tables.price_overrides), f"{dest}/price_override_log"
    if exists(spark, log):
        audit = audit.join(spark.read.parquet(log).select("override_id"), "override_id", "left_anti").select(audit.columns)
    audit.checkpoint().write.mode("append").parquet(log)

    history = f"{dest}/pnl_history"
    if not exists(spark, history):
        write_pnl_history(tables, dest)
    stored = spark.read.parquet(history)
    new = adjusted.filter("overridden").select(F.col("price_date").alias("pnl_date"), "symbol", F.col("spot_price").alias("_new"))
    priced = stored.join(new, ["pnl_date", "symbol"], "left")
    months = [r[0] for r in priced.filter("_new <> spot_price_usd").select(MONTH).distinct().collect()]
    if months:
        # Only the price is replaced; the positions stay those that the history was written with.
        again = (priced.filter(F.col(MONTH).isin(months))
                 .withColumn("spot_price_usd", F.coalesce("_new", "spot_price_usd"))
                 .withColumn("total_cost_usd", F.col("cost_basis_usd")))
        _replace_months(positions.value_positions(again).select(*stored.columns).checkpoint(), history)
    return restated_pnl(tables.trades, adjusted)
