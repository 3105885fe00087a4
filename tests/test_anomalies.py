"""The isolation forest on held-out trades with prices that the test makes wrong on purpose."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ingot.operators.anomalies import fit_forest, price_anomalies


def _trades(spark, rows: int):
    """Made-up trades over 2024 within 1.5% of a spot of 100; every 40th is 5% off."""
    n, noise = F.col("id"), (F.pmod(F.xxhash64("id"), F.lit(3001)) - 1500) / 100_000
    wrong = F.when(n % 80 == 0, 0.05).when(n % 80 == 40, -0.05).otherwise(0)
    return spark.range(rows).select(
        n.cast("string").alias("trade_id"), F.date_add(F.lit("2024-01-01").cast("date"), (n % 366).cast("int")).alias("trade_date"),
        F.lit("XAU").alias("symbol"), F.lit("Buy").alias("buy_sell"), F.lit("C").alias("counterparty"), F.lit(None).cast("string").alias("trader"),
        n.cast("decimal(18,4)").alias("quantity"), F.lit(100).cast("decimal(18,6)").alias("spot_at_trade"),
        ((1 + noise) * (1 + wrong) * 100).cast("decimal(18,6)").alias("trade_price"), (wrong != 0).alias("wrong"))


def test_wrong_prices_are_flagged_on_later_trades(spark):
    trades = _trades(spark, 6000)
    rows = price_anomalies(trades, "2024-07-01").collect()
    assert len(rows) == trades.filter("trade_date >= '2024-07-01'").count()
    wrong, right = [r for r in rows if r.wrong], [r for r in rows if not r.wrong]
    assert np.mean([r.is_anomaly for r in wrong]) >= 0.9 and np.mean([r.is_anomaly for r in right]) <= 0.02
    assert all(0 <= r.anomaly_score <= 1 for r in rows)
    again = price_anomalies(trades.repartition(5), "2024-07-01").collect()
    assert {r.trade_id: r.anomaly_score for r in again} == {r.trade_id: r.anomaly_score for r in rows}


def test_trades_without_a_spot_or_a_past_are_not_flagged(spark):
    trades = _trades(spark, 1000)
    blank = trades.withColumn("spot_at_trade", F.when(F.col("trade_date") < "2024-07-01", F.col("spot_at_trade")))
    assert price_anomalies(blank, "2024-07-01").filter("is_anomaly").count() == 0
    first = price_anomalies(trades, "2024-01-01")
    assert first.count() == 1000 and first.filter("is_anomaly OR anomaly_score <> 0").count() == 0


def test_forest_ranks_outliers_first_and_takes_equal_rows():
    rows = np.random.default_rng(1).normal(size=(2000, 2))
    forest = fit_forest(rows)
    inner, outer = forest.score(np.array([[0.0, 0.0], [6.0, -6.0]]))
    assert inner < 0.5 < outer
    assert len(set(fit_forest(np.zeros((5, 1))).score(np.zeros((3, 1))))) == 1
