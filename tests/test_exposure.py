"""Exposure, concentration and limit reports, including the edges of every threshold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ingot.operators import exposure, measures
from ingot.sources import loader
from ingot.sources.feeds import TRADES
from tests.conftest import LANDED, feed_frame, trade_line


def _trades(spark, lines):
    return loader.load_feed(feed_frame(spark, "trade_feed", [("TRD_B1_x.csv", LANDED, lines)]), TRADES).table


def _metal(symbol, metal, n, side="Buy", status="Confirmed", tid=None, **kw):
    return trade_line(trade_id=tid or f"{symbol}-{n}-{side}", symbol=symbol, metal=metal, buy_sell=side,
                      notional_usd=str(n), status=status, **kw)


def test_concentration_tiers_bins_are_right_closed(spark):
    # Shares 0.40, 0.25, 0.10 and 0.25 of a 100 total: each sits exactly on a bin edge.
    lines = [_metal("XAU", "Gold", 40), _metal("XAG", "Silver", 25), _metal("XPT", "Platinum", 10),
             _metal("HG", "Copper", 25, side="Sell")]
    rows = {r.symbol: r for r in exposure.concentration_tiers(_trades(spark, lines)).collect()}
    assert rows["XAU"].concentration == 0.4 and rows["XAU"].tier == "Medium" and not rows["XAU"].breach
    assert rows["XAG"].tier == "Elevated" and rows["XPT"].tier == "Normal"
    assert rows["HG"].tier == "Elevated"


def test_concentration_breach_threshold_moves_only_the_flag(spark):
    lines = [_metal("XAU", "Gold", 45), _metal("XAG", "Silver", 55)]
    rows = {r.symbol: r for r in exposure.concentration_tiers(_trades(spark, lines), threshold=0.5).collect()}
    assert rows["XAU"].tier == "HIGH" and not rows["XAU"].breach
    assert rows["XAG"].breach


def test_active_exposure_shares_sum_to_one_and_skip_cancelled(spark):
    lines = [_metal("XAU", "Gold", 30), _metal("XAU", "Gold", 10, side="Sell"),
             _metal("XAG", "Silver", 60), _metal("XPD", "Palladium", 1000, status="Cancelled")]
    rows = exposure.active_exposure(_trades(spark, lines)).collect()
    assert {r.symbol for r in rows} == {"XAU", "XAG"}
    assert abs(sum(r.concentration for r in rows) - 1.0) < 1e-9
    xau = [r for r in rows if r.symbol == "XAU"][0]
    assert xau.net_exposure_usd == Decimal("20.00")


def test_book_concentration_flags_on_unrounded_share(spark):
    lines = [_metal("XAU", "Gold", 40, book="PM-PROP-01", tid="a"),
             _metal("XAU", "Gold", 35, book="PM-HEDGE-01", tid="b"),
             _metal("XAU", "Gold", 25, book="PM-CLIENT-01", tid="c"),
             _metal("XAU", "Gold", 99, book="PM-CLIENT-01", tid="d", status="Settled")]
    books = spark.createDataFrame([("PM-PROP-01", "Precious Metals", "Prop"),
                                   ("PM-HEDGE-01", "Precious Metals", "Hedge"),
                                   ("PM-CLIENT-01", "Precious Metals", "Client")],
                                  "book_id string, desk string, book_type string")
    rows = {r.book_id: r for r in exposure.book_concentration(_trades(spark, lines), books).collect()}
    assert rows["PM-PROP-01"].share_pct == 40.0 and rows["PM-PROP-01"].concentration_flag == "~ MEDIUM"
    assert rows["PM-HEDGE-01"].concentration_flag == "~ MEDIUM"
    assert rows["PM-CLIENT-01"].concentration_flag == "✓ NORMAL"
    assert rows["PM-CLIENT-01"].portfolio_total_usd == Decimal("100.00")


def test_long_short_imbalance_at_exactly_fifty_percent(spark):
    lines = [_metal("XAU", "Gold", 1, quantity="75", tid="l"),
             _metal("XAU", "Gold", 1, side="Sell", quantity="25", tid="s")]
    metals = spark.createDataFrame([("XAU", "Gold", "Precious", "troy oz", "LBMA")],
                                   "symbol string, metal_name string, asset_class string, unit string, "
                                   "price_source string")
    row = exposure.long_short_imbalance(_trades(spark, lines), metals).first()
    assert row.imbalance_pct == 50.0 and row.balance_flag == "✓ BALANCED"


def test_leading_counterparty_keeps_ties(spark):
    lines = [_metal("XAU", "Gold", 50, counterparty="CPTY-1", tid="1"),
             _metal("XAU", "Gold", 50, counterparty="CPTY-2", tid="2", side="Sell"),
             _metal("XAU", "Gold", 10, counterparty="CPTY-3", tid="3")]
    rows = measures.leading_counterparty(_trades(spark, lines)).collect()
    assert sorted(r.counterparty for r in rows) == ["CPTY-1", "CPTY-2"]


def test_hot_counterparty_result_survives_repartitioning(spark, sf_small):
    from ingot.plans.tables import Tables
    trades = Tables(spark, sf_small).trades
    a = exposure.counterparty_exposure(trades)
    b = exposure.counterparty_exposure(trades.repartition(13, "counterparty"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    top = a.orderBy(F.desc("gross_exposure_usd")).first()
    assert top.counterparty == "CPTY-00042"
