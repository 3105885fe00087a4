"""Finding benchmark passages in documents by winnowing.

Of every six consecutive 5-word hashes the smallest is kept as a fingerprint. Two texts that share
ten words in a row see the same six hashes there, so they keep at least one fingerprint in common:
no shared span of ten words or more is missed. Each fingerprint hit is extended to the ten-word windows
around it. These are joined with the benchmark's distinct windows, and all words in a window that
stands in both are hit. An item of fewer than ten words is a single window; its one hash is looked
for at every place.

The join yields at most one row per window of a document, however many items hold that window. Windows
that the same items share carry one number for the whole list of items, which is looked up last, once
for each combination of such numbers.

A fixed-size bit table of the benchmark's fingerprints travels to the documents first, so only
documents that may be hit enter a shuffle with their text, however large the benchmark is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.tables import cut
from ingot.llm.text import Run, fields, map_texts, windows

SPAN = 10
GRAM = 5
GRAMS_PER_WINDOW = SPAN - GRAM + 1
TABLE_BITS = 24


def fingerprints(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of the texts with at least ``SPAN`` words, and each one's first word."""
    grams, at = windows(words, counts, GRAM)
    if len(grams) < GRAMS_PER_WINDOW:
        return grams[:0], at[:0]
    sliding = np.lib.stride_tricks.sliding_window_view(grams, GRAMS_PER_WINDOW)
    # the last of equal minima, so that both texts choose alike
    chosen = np.arange(len(sliding)) + GRAMS_PER_WINDOW - 1 - np.argmin(sliding[:, ::-1], axis=1)
    of = np.repeat(np.arange(len(counts)), counts)[at]
    inside = of[:len(sliding)] == of[GRAMS_PER_WINDOW - 1:]
    chosen = np.unique(chosen[inside])
    return grams[chosen], at[chosen]


def _words(run: Run) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = run.words()
    return run.hashes(starts, ends, lower=True), run.per_text(starts)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def index_items(benchmark: DataFrame) -> DataFrame:
    """Each item's window hashes, the size of its windows in words, and its fingerprints."""

    def index(part: pa.RecordBatch) -> dict:
        words, counts = _words(Run(part.column("text")))
        spans, first = windows(words, counts, SPAN)
        marks, at = fingerprints(words, counts)
        ends = np.cumsum(counts)
        of = np.searchsorted(ends, first, "right")
        short = counts[of] < SPAN
        marks_of = np.concatenate([np.searchsorted(ends, at, "right"), of[short]])
        marks = np.concatenate([marks, spans[short]])
        order = np.argsort(marks_of, kind="stable")
        return {"item": part.column("item_id").cast(pa.string()),
                "size": np.minimum(counts, SPAN).astype(np.int32),
                "spans": _lists(spans, np.bincount(of, minlength=len(counts))),
                "marks": _lists(marks[order], np.bincount(marks_of, minlength=len(counts)))}

    longs = T.ArrayType(T.LongType())
    found = map_texts(benchmark, index, fields(
        ("item", T.StringType()), ("size", T.IntegerType()), ("spans", longs), ("marks", longs)),
        keep=[], also=["item_id"])
    return found.where("size > 0")


def _bit_table(items: DataFrame) -> np.ndarray:
    """A bit for each fingerprint's low bits; at most 2**(TABLE_BITS - 6) rows reach the driver."""
    place = F.col("mark").bitwiseAND((1 << TABLE_BITS) - 1)
    rows = (items.select(F.explode("marks").alias("mark")).select(
        F.shiftright(place, 6).alias("word"),
        F.expr("shiftleft(1L, cast(mark & 63 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every document with its words that lie in benchmark windows and the items they come from.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (ids as
    sorted strings) and ``contaminated``. Null and empty texts have no words and are clean; items
    without words match nothing, items without an id count as hits but are not listed. Repeated
    documents and items are each judged. ``keep`` names the columns of ``docs`` to return
    besides ``doc_id``, by default all.
    """
    items = cut(index_items(benchmark))
    sizes = sorted(r[0] for r in items.select("size").where(f"size < {SPAN}").distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(items))

    def probe(part: pa.RecordBatch) -> dict:
        run = Run(part.column("text"))
        words, counts = _words(run)
        found = [fingerprints(words, counts), *[windows(words, counts, n) for n in sizes]]
        there = []
        for marks, _ in found:
            place = marks & np.uint64((1 << TABLE_BITS) - 1)
            there.append((table.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0)
        around = np.zeros(len(words) + 1, np.int64)  # windows that hold a fingerprint found
        hits = found[0][1][there[0]]
        np.add.at(around, np.maximum(hits - GRAMS_PER_WINDOW + 1, 0), 1)
        np.add.at(around, hits + 1, -1)
        spans, at = windows(words, counts, SPAN) if len(hits) else found[0]
        near = np.cumsum(around)[at] > 0
        spans = np.concatenate([spans[near], *[m[t] for (m, _), t in zip(found[1:], there[1:], strict=True)]])
        at = np.concatenate([at[near], *[a[t] for (_, a), t in zip(found[1:], there[1:], strict=True)]])
        order = np.argsort(at, kind="stable")
        per = np.bincount(np.searchsorted(np.cumsum(counts), at, "right"), minlength=len(run))
        return {"n_words": counts.astype(np.int64), "spans": _lists(spans[order], per),
                "passage": part.column("text").take(pa.array(np.arange(len(part)), mask=per == 0))}

    kept = [c for c in (docs.columns if keep is None else keep) if c not in _ADDED]
    kept = kept if "doc_id" in kept else ["doc_id", *kept]
    longs = T.ArrayType(T.LongType())
    probed = cut(map_texts(docs, probe, fields(
        ("n_words", T.LongType()), ("spans", longs), ("passage", T.StringType())), keep=kept)
        .withColumn("row", F.monotonically_increasing_id()))

    known = cut(items.select("item", F.explode("spans").alias("span")).groupBy("span")
                .agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn("group", F.xxhash64("items")))
    evidence = cut(probed.where("size(spans) > 0").select("row", F.explode(F.array_distinct("spans")).alias("span"))
                   .join(known.select("span", "group"), "span").groupBy("row")
                   .agg(F.collect_list("span").alias("evidence"), F.sort_array(F.collect_set("group")).alias("groups")))
    named = (evidence.select("groups").distinct().select("groups", F.explode("groups").alias("group"))
             .join(known.select("group", "items").dropDuplicates(["group"]), "group").groupBy("groups")
             .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    joined = probed.drop("spans").join(evidence.join(named, "groups").drop("groups"), "row", "left").withColumn(
        "items", F.coalesce("items", F.array().cast("array<string>")))

    def extend(part: pa.RecordBatch) -> dict:
        n_hit = np.zeros(len(part), np.int64)
        rows = np.flatnonzero(part.column("evidence").is_valid().to_numpy(zero_copy_only=False))
        some = part.take(pa.array(rows))
        words, counts = _words(Run(some.column("passage")))
        for row, end, count, spans in zip(rows, np.cumsum(counts), counts, some.column("evidence"), strict=True):
            own, spans = words[end - count:end], spans.values.to_numpy().view(np.uint64)
            cover = np.zeros(count + 1, np.int64)
            for size in [*sizes, SPAN]:
                if size <= count:
                    hits = np.flatnonzero(np.isin(windows(own, np.array([count]), size)[0], spans))
                    cover[hits] += 1
                    cover[hits + size] -= 1
            n_hit[row] = np.count_nonzero(np.cumsum(cover[:-1]))
        return {"n_hit": n_hit, "contaminated": n_hit > 0}

    found = map_texts(joined, extend, fields(("n_hit", T.LongType()), ("contaminated", T.BooleanType())),
                      text="passage", keep=[*kept, "n_words", "items"], also=["evidence"])
    return found.select(*kept, "n_words", "n_hit", "items", "contaminated")


_ADDED = {"n_words", "n_hit", "items", "contaminated", "spans", "passage", "evidence", "row"}
