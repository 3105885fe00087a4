"""Realised profit against plain queues, and restated positions against loads of what had landed."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal
from ingot.operators.realised import realised_pnl
from ingot.operators.restatements import position_restatements, restated_pnl
from ingot.sources import loader
from tests.conftest import feed_frame, trade_line


def _trades(spark, lines):
    return loader.load_trades(feed_frame(spark, "trade_feed", [("T.csv", dt.datetime(2024, 5, 1), lines)]))


def _queues(lines, as_of):
    """Realised rows by taking units from two queues, trade by trade."""
    waiting, found = defaultdict(deque), defaultdict(lambda: [Decimal(0)] * 3)
    for t in sorted(lines, key=lambda t: (t["trade_date"], t["trade_id"])):
        if t["trade_date"] > as_of or t["status"] == "Cancelled":
            continue
        left, buys = Decimal(t["quantity"]), t["buy_sell"] == "Buy"
        mine, other = (waiting[t["book"], t["symbol"], side] for side in (buys, not buys))
        while left and other:
            date, units, price = other.popleft()
            n = min(left, units)
            row = found[max(date, t["trade_date"]), t["book"], t["symbol"]]
            paid, got = (t["trade_price"], price) if buys else (price, t["trade_price"])
            found[max(date, t["trade_date"]), t["book"], t["symbol"]] = [
                row[0] + n, row[1] + n * Decimal(got), row[2] + n * Decimal(paid)]
            left -= n
            if units > n:
                other.appendleft((date, units - n, price))
        if left:
            mine.append((t["trade_date"], left, t["trade_price"]))
    cent = Decimal("0.01")
    return {(*k, n, got.quantize(cent, "ROUND_HALF_UP"), paid.quantize(cent, "ROUND_HALF_UP"))
            for k, (n, got, paid) in found.items()}


def test_realised_profit_equals_queues(spark):
    r = random.Random(8)
    lines = [trade_line(
        trade_id=f"T{r.randrange(10**6):06}-{i}", trade_date=str(dt.date(2024, 3, 1) + dt.timedelta(r.randrange(12))),
        settlement_date="2024-04-30", buy_sell=r.choice(["Buy", "Sell"]), book=r.choice(["PM-PROP-01", "PM-HEDGE-01"]),
        symbol=r.choice(["XAU", "XAG"]), quantity=str(r.choice([1, 2, "0.0001", "17.5", 400])),
        trade_price=f"{r.uniform(1, 3000):.6f}", status=r.choice(["Settled"] * 5 + ["Cancelled"])) for i in range(400)]
    got = {(str(x.realised_date), *tuple(x)[1:-1]) for x in realised_pnl(_trades(spark, lines), "2024-03-10").collect()}
    assert got == _queues(lines, "2024-03-10") and len(got) > 20


def test_nothing_is_realised_without_both_sides(spark):
    only = _trades(spark, [trade_line(trade_id="T1"), trade_line(trade_id="T2")])
    assert realised_pnl(only).count() == 0 and realised_pnl(only.where("false")).count() == 0


def test_restated_pnl_of_an_overridden_weekend_price(spark):
    trades = _trades(spark, [trade_line(trade_id="T1", quantity="10", notional_usd="20000"),
                             trade_line(trade_id="T2", quantity="4", buy_sell="Sell", notional_usd="9000"),
                             trade_line(trade_id="T3", trade_date="2024-03-04", settlement_date="2024-03-06"),
                             trade_line(trade_id="T4", book="PM-HEDGE-01"),
                             trade_line(trade_id="T5", book="PM-HEDGE-01", buy_sell="Sell")])
    adjusted = spark.sql("select date'2024-03-02' price_date, 'XAU' symbol, cast(2000 as decimal(18,6)) vendor_price, "
                         "cast(2100.5 as decimal(18,6)) spot_price, true overridden, 7L override_id")
    row, = restated_pnl(trades, adjusted).collect()
    assert (row.net_quantity, row.vendor_pnl_usd, row.restated_pnl_usd, row.pnl_change_usd) == (6, 1000, 1603, 603)
