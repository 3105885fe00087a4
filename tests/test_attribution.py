"""Profit attribution and the value-at-risk backtest on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from ingot.operators.attribution import daily_pnl_attribution, last_known_prices
from ingot.operators.value_at_risk import var_backtest


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def trades(spark, rows):
    data = [(day(d), book, symbol, side, qty, cost, status) for d, book, symbol, side, qty, cost, status in rows]
    return spark.createDataFrame(data, "trade_date date, book_id string, symbol string, buy_sell string, _q int, _c int, status string").selectExpr(
        "trade_date", "book_id", "symbol", "buy_sell", "cast(_q as decimal(18,4)) quantity",
        "cast(_c as decimal(18,2)) notional_usd", "status")


def prices(spark, rows):
    return spark.createDataFrame([(day(d), s, float(p)) for d, s, p in rows], "price_date date, symbol string, _p double").selectExpr(
        "price_date", "symbol", "cast(_p as decimal(18,6)) spot_price")


def test_last_known_price_holds_until_the_next_one(spark):
    history = prices(spark, [("2024-03-01", "XAU", 10), ("2024-03-05", "XAU", 12)])  # a Friday and a Tuesday
    got = {str(r.day): (float(r.spot_price_usd), r.price_age_days)
           for r in last_known_prices(history, "2024-02-28", "2024-03-06").collect()}
    assert got == {"2024-03-01": (10, 0), "2024-03-04": (10, 3), "2024-03-05": (12, 0), "2024-03-06": (12, 1)}


def test_profit_splits_into_price_and_trading(spark):
    book = trades(spark, [
        ("2024-03-02", "A", "XAU", "Buy", 10, 95, "Settled"),      # a Saturday: counts from Monday
        ("2024-03-05", "A", "XAU", "Sell", 10, 130, "Confirmed"),  # flat from here on, the gain stays
        ("2024-03-04", "A", "XAU", "Buy", 99, 99, "Cancelled"),
        ("2024-03-04", "A", "XAG", "Buy", 1, 1, "Settled")])       # never priced
    history = prices(spark, [("2024-03-01", "XAU", 10), ("2024-03-05", "XAU", 12), ("2024-03-06", "XAU", 50)])
    got = [(str(r.pnl_date), *(int(r[c]) for c in ("net_quantity", "pnl_usd", "pnl_change_usd", "price_effect_usd", "trading_effect_usd")))
           for r in daily_pnl_attribution(book, history, "2024-03-01", "2024-03-06").orderBy("pnl_date").collect()]
    assert got == [("2024-03-04", 10, 5, 5, 0, 5), ("2024-03-05", 0, 35, 30, 20, 10), ("2024-03-06", 0, 35, 0, 0, 0)]
    later = daily_pnl_attribution(book, history, "2024-03-05", "2024-03-05").collect()
    assert [int(r.pnl_change_usd) for r in later] == [30]  # compared with the day before the range
    assert daily_pnl_attribution(book.limit(0), history).count() == 0


def test_backtest_waits_for_a_price_of_every_holding(spark):
    history = prices(spark, [
        ("2024-03-01", "XAU", 100), ("2024-03-01", "HG", 10), ("2024-03-04", "XAU", 90), ("2024-03-04", "HG", 10),
        ("2024-03-05", "XAU", 10), ("2024-03-06", "XAU", 45), ("2024-03-06", "HG", 20)])
    valued = spark.createDataFrame(
        [(day("2024-03-04"), "Precious Metals", "XAU", 1000), (day("2024-03-04"), "Base Metals", "HG", 100)],
        "pnl_date date, desk string, symbol string, _m int").selectExpr("pnl_date", "desk", "symbol", "cast(_m as decimal(28,2)) mtm_value_usd")
    rows = {r.scope: r for r in var_backtest(valued, history, min_scenarios=1).collect()}
    assert {s: (r.scenario_count, round(r.value_at_risk_usd), str(r.outcome_date), round(r.actual_loss_usd), r.exceeded)
            for s, r in rows.items()} == {
        "Precious Metals": (1, 100, "2024-03-06", 500, True), "Base Metals": (1, 0, "2024-03-06", -100, False),
        "Firm": (1, 100, "2024-03-06", 400, True)}
    assert var_backtest(valued, history, min_scenarios=2).count() == 0
