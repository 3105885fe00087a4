"""Netting, valuation, position history and the desk roll-up."""

from __future__ import annotations

import datetime as dt
from ingot.sources import loader
from ingot.sources.feeds import PRICES, TRADES
from tests.conftest import LANDED, feed_frame


def _trades(spark, lines):
    return loader.load_feed(feed_frame(spark, "trade_feed", [("TRD_B1_x.csv", LANDED, lines)]), TRADES).table


def test_price_rows_are_unique_per_day_and_symbol(spark, odd_dir):
    prices = loader.load_feed(spark.read.parquet(f"{odd_dir}/price_feed.parquet"), PRICES).table
    assert prices.groupBy("price_date", "symbol").count().filter("count > 1").count() == 0
