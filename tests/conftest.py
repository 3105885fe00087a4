"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ingot.sources.feeds import FEEDS


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


LANDED = dt.datetime(2024, 1, 2, 18, 0)


def feed_frame(spark, feed_name: str, files: list[tuple[str, dt.datetime, list[dict]]]):
    """A landed feed built from (file name, landing time, lines) with every data column as text."""
    feed = FEEDS[feed_name]
    rows = []
    for name, landed, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, landed, *[line.get(c) for c in feed.data_columns]))
    schema = "source_file string, line_no long, landed_at timestamp_ntz, " + ", ".join(
        f"`{c}` string" for c in feed.data_columns)
    return spark.createDataFrame(rows, schema)


def trade_line(**overrides) -> dict:
    """A valid trade line (values made up for the tests); keyword arguments replace fields."""
    line = {
        "trade_id": "T1", "trade_date": "2024-03-01", "settlement_date": "2024-03-05", "metal": "Gold",
        "symbol": "XAU", "desk": "Precious Metals", "book": "PM-PROP-01", "trader": "A. Trader",
        "counterparty": "CPTY-00001", "buy_sell": "Buy", "trade_type": "Spot", "quantity": "10",
        "unit": "troy oz", "trade_price": "2000", "spot_at_trade": "1999.5", "currency": "USD",
        "notional_usd": "20000", "status": "Confirmed",
    }
    line.update(overrides)
    return line
