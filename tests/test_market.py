"""Returns, volatility, correlation and normality, checked against brute-force numpy."""

from __future__ import annotations

from pyspark.sql import functions as F

import math

import numpy as np
import pandas as pd
import pytest

from ingot.functions.shapiro import shapiro_wilk
from ingot.operators import market, stats
from ingot.plans.tables import Tables


@pytest.fixture(scope="module")
def prices(spark, sf_small):
    return Tables(spark, sf_small).prices.cache()


@pytest.fixture(scope="module")
def price_frame(prices) -> pd.DataFrame:
    pdf = prices.select("symbol", "price_date", "spot_price").toPandas()
    pdf["spot_price"] = pdf["spot_price"].astype(float)
    return pdf.sort_values(["symbol", "price_date"]).reset_index(drop=True)


def _numpy_returns(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    out["r"] = out.groupby("symbol")["spot_price"].transform(lambda s: np.log(s / s.shift(1)))
    return out.dropna(subset=["r"])


def test_log_returns_match_numpy(prices, price_frame):
    got = market.log_returns(prices).toPandas().sort_values(["symbol", "price_date"]).reset_index(drop=True)
    want = _numpy_returns(price_frame).reset_index(drop=True)
    assert len(got) == len(want)
    assert np.allclose(got["log_return"].to_numpy(float), want["r"].to_numpy(float), atol=1e-12)


def test_rolling_volatility_matches_pandas(prices, price_frame):
    want = _numpy_returns(price_frame)
    want["vol"] = want.groupby("symbol")["r"].transform(lambda s: s.rolling(30, min_periods=15).std(ddof=1))
    want = want.dropna(subset=["vol"])
    got = market.rolling_volatility(prices, 30).toPandas()
    merged = got.merge(want, on=["symbol", "price_date"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert np.allclose(merged["volatility_pct"], (merged["vol"] * math.sqrt(252) * 100).round(4), atol=1e-4)


def test_realised_volatility_is_population_with_no_warm_up(spark, sf_small, prices, price_frame):
    metals = Tables(spark, sf_small).metals
    got = market.realised_volatility(prices, metals).toPandas()
    want = _numpy_returns(price_frame)
    want["vol"] = want.groupby("symbol")["r"].transform(lambda s: s.rolling(30, min_periods=1).std(ddof=0))
    merged = got.merge(want, on=["symbol", "price_date"])
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged["volatility_30d_pct"], merged["vol"] * math.sqrt(252) * 100, atol=1e-4)
    firsts = got.sort_values("price_date").groupby("symbol").head(1)
    assert (firsts["volatility_30d_pct"] == 0).all()


def test_correlation_matches_numpy_on_shared_dates(prices, price_frame):
    got = stats.return_correlation(prices).toPandas()
    wide = _numpy_returns(price_frame).pivot(index="price_date", columns="symbol", values="r")
    for row in got.itertuples():
        pair = wide[[row.symbol_a, row.symbol_b]].dropna() if row.symbol_a != row.symbol_b \
            else wide[[row.symbol_a]].dropna()
        a = pair.iloc[:, 0].to_numpy()
        b = pair.iloc[:, -1].to_numpy()
        assert row.n_obs == len(a)
        assert round(float(np.corrcoef(a, b)[0, 1]), 4) == pytest.approx(row.correlation, abs=1e-4)
    assert len(got) == wide.shape[1] ** 2


def test_complete_date_correlation_has_symmetric_p_values(prices):
    got = stats.return_correlation_complete(prices).toPandas()
    assert got["n_obs"].nunique() == 1
    diag = got[got.symbol_a == got.symbol_b]
    assert (diag["correlation"] == 1.0).all() and (diag["p_value"] == 0.0).all()
    lookup = {(r.symbol_a, r.symbol_b): r.p_value for r in got.itertuples()}
    for (a, b), p in lookup.items():
        assert p == pytest.approx(lookup[(b, a)])
        assert 0.0 <= p <= 1.0


def test_shapiro_wilk_on_the_classic_worked_example():
    # The weights of eleven men from the original 1965 paper, where W is about 0.79.
    w, p = shapiro_wilk(np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], dtype=float))
    assert w == pytest.approx(0.79, abs=0.01)
    assert p < 0.01


def test_shapiro_wilk_accepts_normal_and_rejects_uniform_squares():
    rng = np.random.default_rng(7)
    w, p = shapiro_wilk(rng.normal(size=400))
    assert w > 0.99 and p > 0.05
    w2, p2 = shapiro_wilk(rng.uniform(size=400) ** 4)
    assert p2 < 1e-6


def test_normality_tests_use_first_500_returns(prices):
    got = stats.normality_tests(prices).toPandas()
    assert list(got.columns) == ["symbol", "n_obs", "w_statistic", "p_value", "is_normal"]
    assert (got["n_obs"] >= 10).all()
    assert got["p_value"].is_monotonic_increasing
    assert set(got["is_normal"]) <= {"Yes", "No"}


def test_override_audit_matches_the_applied_prices(spark, sf_small, prices):
    overrides = Tables(spark, sf_small).price_overrides
    applied = market.apply_price_overrides(prices, overrides).filter("overridden")
    audit = market.override_audit(prices, overrides)
    pairs = applied.select("price_date", "symbol", "override_id", "vendor_price", "spot_price")
    assert pairs.exceptAll(audit.select("price_date", "symbol", "override_id", "old_price", "new_price")).count() == 0
    assert audit.count() == applied.count() > 0


def test_percentages_are_rounded_once(spark):
    from ingot.functions.numeric import pct_of_abs, ratio
    sides = spark.sql("select cast(1234.496 as decimal(38,6)) a, cast(-1000000 as decimal(38,6)) b, 1 c, 3 d")
    row = sides.select(pct_of_abs(F.col("a"), F.col("b")).alias("pct"), ratio(F.col("c"), F.col("d")).alias("third"),
                       ratio(F.col("c"), F.col("d") - 3).alias("none")).first()
    assert row.pct == 0.1234 and abs(float(row.third) - 1 / 3) < 1e-15 and row.none is None

