"""Load a landed feed into its table: validate, normalise, derive and upsert.

The plan per feed is: check every rule in one projection, derive missing values,
then keep the last valid line per key in landing order (re-delivered copies of a
line collapse there). All of it is lazy; a caller that needs both the table and the
rejections should persist the checked lines once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.numeric import MONEY
from ingot.sources.feeds import FEEDS, LINE_ORDER, PNL, POSITIONS, PRICES, TRADES, Feed
from ingot.sources.validation import (
    check_lines,
    distinct_lines,
    kept_columns,
    key_sources,
    lenient_rows,
    rejection_rows,
    typed_lines,
    typed_rows,
)


@dataclass
class LoadResult:
    """Lazy outputs of one feed load."""

    feed: Feed
    lines: DataFrame
    checked: DataFrame
    valid: DataFrame
    """All valid lines with their loaded values, replaced ones included."""
    stored: DataFrame
    rejected: DataFrame

    @property
    def table(self) -> DataFrame:
        """The table's own columns, without the ones that tell where a row came from."""
        return self.stored.select(*self.feed.output_columns)

    def validated(self) -> "LoadResult":
        """The same load with the feed validated once, into the shared checkpoint folder.

        The table, the rejections and the counts then all read the checked lines. Only
        the columns those outputs need are written.
        """
        checked = self.checked.select(*kept_columns(self.feed)).checkpoint()
        valid = _with_derived(self.feed, typed_rows(checked, self.feed))
        return _finish(self.feed, self.lines, checked, valid, last_per_key(valid, self.feed.key))


def derive_notional(trades: DataFrame) -> DataFrame:
    """Fill a missing notional with quantity × trade price, half-up to cents; keep given ones."""
    product = F.round(F.col("quantity").cast("decimal(19,4)") * F.col("trade_price"), 2)
    return trades.withColumn("notional_usd", F.coalesce("notional_usd", product.cast(MONEY)))


def last_per_key(rows: DataFrame, key: tuple[str, ...], order: tuple[str, ...] = LINE_ORDER) -> DataFrame:
    """Keep the last row per key in the given order (later loads replace earlier ones).

    ``row_number() == 1`` lets Spark insert a map-side group limit before the
    shuffle, so only one candidate per key and task crosses the network.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def stored_columns(feed: Feed) -> list[str]:
    """The columns of a written table: its own, then the landing order that decides between loads."""
    return [*feed.output_columns, *[c for c in LINE_ORDER if c not in feed.output_columns]]


def _with_derived(feed: Feed, rows: DataFrame) -> DataFrame:
    return derive_notional(rows) if feed is TRADES else rows


def _first_lines(rows: DataFrame, feed: Feed, copies: bool) -> DataFrame:
    """The valid ones among the first lines of each id in each file; later ones there are duplicates.

    ``rows`` are typed lines, already together by key, and leave sorted by it. ``copies`` keeps
    re-delivered copies of a line.
    """
    same_id = Window.partitionBy(*feed.key, "source_file", "_as_given").orderBy("line_no")
    place = F.rank() if copies else F.row_number()
    return (rows.withColumn("_place", place.over(same_id)).filter("_place = 1").filter("_passes")
            .drop("_place", "_passes", "_as_given"))


def _latest_of_sorted(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``last_per_key`` of distinct lines that are already sorted by key, without sorting them again."""
    line = F.struct(*LINE_ORDER)
    latest = F.max(line).over(Window.partitionBy(*key))
    return rows.withColumn("_latest", latest).filter(F.col("_latest") == line).drop("_latest")


def _finish(feed: Feed, lines: DataFrame, checked: DataFrame, valid: DataFrame, latest: DataFrame) -> LoadResult:
    rejected = rejection_rows(distinct_lines(checked.filter(~F.col("_valid"))), feed)
    return LoadResult(feed, lines, checked, valid, latest.select(*stored_columns(feed)), rejected)


def load_feed(feed_df: DataFrame, feed: Feed) -> LoadResult:
    """Validate and upsert one landed feed; returns the table and the rejection rows.

    Re-delivered copies of a line are identical in every column, so they pass or
    fail together and collapse in the keep-last-per-key step. The full-width feed
    is therefore never de-duplicated as a whole: only the rejected lines, and the
    three narrow columns the line counts need, are made distinct.

    An in-file id is also the table's key. So one shuffle by key brings together both the
    lines that repeat an id in a file and the versions of a row, and only the typed
    columns that a report reads take part in it.
    """
    typed = _with_derived(feed, typed_lines(feed_df, feed))
    if feed.duplicate_id:
        together = typed.dropna(subset=list(feed.key)).repartition(*feed.key)
        valid = _first_lines(together, feed, copies=True)
        latest = _latest_of_sorted(_first_lines(together, feed, copies=False), feed.key)
    else:
        valid = typed.filter("_passes").drop("_passes")
        latest = last_per_key(valid, feed.key)
    return _finish(feed, feed_df, check_lines(feed_df, feed), valid, latest)


def load_trades(trade_feed: DataFrame) -> DataFrame:
    """The trades table: one row per trade_id, the last valid line across files winning."""
    return load_feed(trade_feed, TRADES).table


def load_prices(price_feed: DataFrame) -> DataFrame:
    """Price history: one row per (price_date, symbol), corrections replacing earlier quotes."""
    return load_feed(price_feed, PRICES).table


def load_positions(position_feed: DataFrame) -> DataFrame:
    """Position snapshots: one row per (as_of_date, book_id, symbol), restatements winning."""
    return load_feed(position_feed, POSITIONS).table


def load_pnl(pnl_feed: DataFrame) -> DataFrame:
    """Daily PnL snapshots: one row per (pnl_date, book_id, symbol)."""
    return load_feed(pnl_feed, PNL).table


def lenient_load(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """Typed read that rejects nothing; used for profiling raw feeds."""
    return distinct_lines(lenient_rows(feed_df, feed), whole_rows=True)


def upsert(target: DataFrame, batch: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Replace whole target rows by key with the batch's rows; new keys are inserted."""
    kept = target.join(batch.select(*key), list(key), "left_anti")
    return kept.unionByName(batch)


def load_counts(result: LoadResult, target: DataFrame | None = None) -> DataFrame:
    """One row of load counts for a feed: read, valid, rejected, inserted, updated.

    Inserted keys are new to ``target``; updated keys replace a target row. With
    no target the load starts from an empty table. Everything is counted from one
    narrow projection of the checked lines (file, line, verdict and typed key),
    made distinct once: the table has one row per distinct valid key, so its
    size needs no second pass through keep-last-per-key. The key counts join the
    line counts as scalar subqueries, so no row-level join is planned.
    """
    key = list(result.feed.key)
    keys = [F.col(src).alias(k) for k, src in key_sources(result.feed).items()]
    lines = result.checked.select("source_file", "line_no", "_valid", *keys).distinct()
    valid_keys = lines.filter("_valid").select(*key).distinct()
    if target is None:
        inserted = valid_keys.agg(F.count(F.lit(1))).scalar()
        updated = F.lit(0).cast("bigint")
    else:
        hits = target.select(*key).distinct().withColumn("_hit", F.lit(True))
        flagged = valid_keys.join(hits, key, "left")
        inserted = flagged.agg(F.count_if(F.col("_hit").isNull())).scalar()
        updated = flagged.agg(F.count_if(F.col("_hit"))).scalar()
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("_valid").alias("rows_valid"),
        F.count_if(~F.col("_valid")).alias("rows_rejected"),
    )
    return counts.select(
        F.lit(result.feed.table).alias("table_name"), "rows_read", "rows_valid", "rows_rejected",
        inserted.alias("rows_inserted"), updated.alias("rows_updated"),
        F.lit(False).alias("skipped"),
    )


def skipped_counts(spark, feed: Feed) -> DataFrame:
    """The run-log row of a feed whose input is missing."""
    return spark.range(1).select(
        F.lit(feed.table).alias("table_name"),
        *[F.lit(0).cast("bigint").alias(c) for c in
          ("rows_read", "rows_valid", "rows_rejected", "rows_inserted", "rows_updated")],
        F.lit(True).alias("skipped"),
    )


def run_status(counts: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Add rejection_rate, status and run_failed to per-table load counts.

    A rate above the threshold warns its table and fails the whole run; exactly
    the threshold passes. The frame holds one row per feed, so the run-wide flag is
    a window over a handful of rows.
    """
    rate = F.when(F.col("rows_read") > 0,
                  (F.col("rows_rejected") / F.col("rows_read")).cast("double")).otherwise(F.lit(0.0))
    status = (F.when(F.col("skipped"), "SKIPPED")
              .when(F.col("rejection_rate") > threshold, "COMPLETE_WITH_WARNINGS")
              .otherwise("COMPLETE"))
    out = counts.withColumn("rejection_rate", rate).withColumn("status", status)
    failed = F.max(F.col("rejection_rate") > threshold).over(Window.partitionBy())
    return out.withColumn("run_failed", F.coalesce(failed, F.lit(False))).drop("skipped")


__all__ = [
    "FEEDS", "LoadResult", "derive_notional", "last_per_key", "load_feed", "load_trades",
    "load_prices", "load_positions", "load_pnl", "lenient_load", "upsert", "load_counts",
    "skipped_counts", "run_status",
]
