"""Return correlation and normality tests over daily log returns."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ingot.functions import distributions, shapiro
from ingot.functions.distributions import correlation_p_value
from ingot.functions.shapiro import shapiro_wilk
from ingot.operators.market import log_returns

SHAPIRO_MAX_N = 500
SHAPIRO_MIN_N = 10


def _ship_with_tasks() -> None:
    """Pickle the pandas steps and their numeric helpers by value.

    Python workers then run them without an installed copy of this package.
    """
    from pyspark import cloudpickle
    for module in (distributions, shapiro, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def _daily_returns(prices: DataFrame) -> DataFrame:
    """One return per (price_date, symbol); a repeated pair is averaged."""
    return log_returns(prices).groupBy("price_date", "symbol").agg(F.avg("log_return").alias("r"))


def _pair_correlation(returns: DataFrame, everything: DataFrame) -> DataFrame:
    """Pearson r and the count of shared dates for every ordered symbol pair.

    The self-join is on date, so each date pairs at most symbols² rows; the
    pair moments are then a plain grouped aggregate. r is the sample covariance
    over the product of sample deviations, null when either series is constant
    or fewer than two dates are shared. Every pair of symbols in ``everything`` gets a row.
    """
    a = returns.select("price_date", F.col("symbol").alias("symbol_a"), F.col("r").alias("ra"))
    b = returns.select("price_date", F.col("symbol").alias("symbol_b"), F.col("r").alias("rb"))
    pairs = a.join(b, "price_date").filter(F.col("symbol_a") <= F.col("symbol_b"))
    pairs = pairs.filter(F.col("ra").isNotNull() & F.col("rb").isNotNull())
    agg = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.covar_samp("ra", "rb").alias("_cov"),
        F.stddev_samp("ra").alias("_sa"),
        F.stddev_samp("rb").alias("_sb"))
    den = F.col("_sa") * F.col("_sb")
    r = F.when((F.col("n_obs") >= 2) & (den > 0), F.try_divide(F.col("_cov"), den))
    r = F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)
    half = agg.select("symbol_a", "symbol_b", r.alias("_r"), "n_obs")
    mirror = half.filter(F.col("symbol_a") != F.col("symbol_b")).select(
        F.col("symbol_b").alias("symbol_a"), F.col("symbol_a").alias("symbol_b"), "_r", "n_obs")
    found = half.unionByName(mirror)
    symbols = everything.agg(F.collect_set("symbol").alias("_all"))  # a handful of metals
    every = (symbols.select(F.explode("_all").alias("symbol_a"), "_all")
             .select("symbol_a", F.explode("_all").alias("symbol_b")))
    return every.join(found, ["symbol_a", "symbol_b"], "left").fillna(0, ["n_obs"])


def return_correlation(prices: DataFrame) -> DataFrame:
    """Pearson correlation of daily log returns for every symbol pair over the dates it shares."""
    returns = _daily_returns(prices)
    full = _pair_correlation(returns, returns)
    return (full.select("symbol_a", "symbol_b", F.round("_r", 4).alias("correlation"), "n_obs")
            .orderBy("symbol_a", "symbol_b"))


def _p_values(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(correlation_p_value(r.to_numpy(dtype=float, na_value=np.nan),
                                         n.to_numpy(dtype=float, na_value=np.nan)))


def return_correlation_complete(prices: DataFrame) -> DataFrame:
    """Correlation per pair over only the dates on which every symbol has a return, with p-values.

    Complete dates are found by counting symbols per date against the distinct
    symbol count (a scalar subquery). The t-distribution p-value runs as an
    Arrow-batched pandas UDF on the aggregated pair rows only.
    """
    _ship_with_tasks()
    rets = _daily_returns(prices)
    n_symbols = rets.agg(F.count_distinct("symbol")).scalar()
    complete = (rets.groupBy("price_date").agg(F.count_distinct("symbol").alias("_k"))
                .filter(F.col("_k") == n_symbols).select("price_date"))
    full = _pair_correlation(rets.join(complete, "price_date", "left_semi"), rets)
    return (full.select("symbol_a", "symbol_b", F.round("_r", 4).alias("correlation"), "n_obs",
                        pandas_udf(_p_values, "double")(F.col("_r"), F.col("n_obs")).alias("p_value"))
            .orderBy("symbol_a", "symbol_b"))


def _shapiro_group(pdf: pd.DataFrame) -> pd.DataFrame:
    w, p = shapiro_wilk(pdf["log_return"].to_numpy(dtype=float))
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "w": [w], "p": [p]})


def normality_tests(prices: DataFrame) -> DataFrame:
    """Shapiro-Wilk test of each symbol's first 500 daily log returns (symbols with at least 10).

    The test reads at most 500 values per symbol, so each pandas group is bounded
    by construction; the full count comes from a Spark aggregate.
    """
    _ship_with_tasks()
    rets = log_returns(prices).filter(F.col("log_return").isNotNull())
    counts = rets.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_obs")).filter(F.col("n_obs") >= SHAPIRO_MIN_N)
    first = (rets.withColumn("_i", F.row_number().over(Window.partitionBy("symbol").orderBy("price_date")))
             .filter(F.col("_i") <= SHAPIRO_MAX_N)
             .join(counts.select("symbol"), "symbol", "left_semi")
             .select("symbol", "log_return"))
    tested = first.groupBy("symbol").applyInPandas(_shapiro_group, "symbol string, w double, p double")
    out = counts.join(tested, "symbol").select(
        "symbol", "n_obs", F.round("w", 4).alias("w_statistic"), F.round("p", 4).alias("p_value"),
        F.when(F.col("p") > 0.05, "Yes").otherwise("No").alias("is_normal"), "p")
    return out.orderBy("p", "symbol").drop("p")
