"""The tables that reports read, from landed feeds or from a loaded warehouse.

``Tables`` derives the loaded tables (trades, price history, positions, daily PnL)
from a folder of landed feeds with the load rules, lazily, so every plan starts at
the parquet scan. ``Warehouse`` reads the tables that the load and seed jobs wrote, so
a feed validated once serves every report.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ingot.plans.session import shared_folder
from ingot.sources import loader
from ingot.sources.feeds import PNL, POSITIONS, PRICES, TRADES, Feed


class Tables:
    """Lazy DataFrames over one folder of ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def has(self, name: str) -> bool:
        """Whether the folder holds this feed or reference table."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}.parquet")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    @cached_property
    def trade_load(self) -> loader.LoadResult:
        return loader.load_feed(self.raw("trade_feed"), TRADES)

    @cached_property
    def price_load(self) -> loader.LoadResult:
        return loader.load_feed(self.raw("price_feed"), PRICES)

    @cached_property
    def position_load(self) -> loader.LoadResult:
        return loader.load_feed(self.raw("position_feed"), POSITIONS)

    @cached_property
    def pnl_load(self) -> loader.LoadResult:
        return loader.load_feed(self.raw("pnl_feed"), PNL)

    def load(self, feed_name: str) -> loader.LoadResult:
        return {
            "trade_feed": self.trade_load,
            "price_feed": self.price_load,
            "position_feed": self.position_load,
            "pnl_feed": self.pnl_load,
        }[feed_name]

    @property
    def trades(self) -> DataFrame:
        return self.trade_load.table

    @cached_property
    def written_trades(self) -> DataFrame:
        """The trades table loaded once into the shared checkpoint folder, for callers that read it several times."""
        folder = f"{shared_folder(self.spark)}/trades-{uuid.uuid4().hex}"
        self.trades.write.parquet(folder)
        return self.spark.read.parquet(folder)

    @property
    def prices(self) -> DataFrame:
        return self.price_load.table

    @property
    def positions(self) -> DataFrame:
        return self.position_load.table

    @property
    def pnl(self) -> DataFrame:
        return self.pnl_load.table

    @property
    def metals(self) -> DataFrame:
        return self.raw("metals")

    @property
    def books(self) -> DataFrame:
        return self.raw("books")

    @property
    def credit_limits(self) -> DataFrame:
        return self.raw("credit_limits")

    @property
    def price_overrides(self) -> DataFrame:
        return self.raw("price_overrides")


class Warehouse(Tables):
    """The tables written by the load and seed jobs under one folder."""

    def _written(self, feed: Feed) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{feed.table}").select(*feed.output_columns)

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @property
    def trades(self) -> DataFrame:
        return self._written(TRADES)

    @property
    def written_trades(self) -> DataFrame:
        return self.trades

    @property
    def prices(self) -> DataFrame:
        return self._written(PRICES)

    @property
    def positions(self) -> DataFrame:
        return self._written(POSITIONS)

    @property
    def pnl(self) -> DataFrame:
        return self._written(PNL)
