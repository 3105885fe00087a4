"""Drawing the documents that most resemble a target distribution.

A text's features are its runs of one to three words, hashed into buckets by CRC-32. The buckets
are counted over all documents and over all target texts; a document's weight is the sum of its
features' log ratios. Gumbel noise seeded by the id turns the highest weights into a random draw
without replacement that comes out the same in every run.

CRCs are computed for many features at once: distinct features of equal length form the columns
of a two-dimensional byte array, all their CRCs advance together byte by byte, and the results
are scattered back to every place where the feature stands.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.positions import number_rows
from ingot.llm.tables import cut
from ingot.llm.text import LETTERS, Run, fields, map_texts, mix, runs

BUCKETS = 10_000
MOST_WORDS = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: Words whose features are hashed together, which bounds memory within very long texts.
BLOCK_WORDS = 1 << 17
#: Bytes of equally long features that are hashed together. A longer feature is hashed by itself.
MATRIX_BYTES = 1 << 20
LONG_FEATURE = 512

_SPACE = 0x20
#: What one byte does to a CRC, for each value of its low eight bits.
_CRC_STEP = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)


def crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch of ``data``, grouped by length."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths)) if len(lengths) else np.zeros(0, np.int64)
    for length in np.unique(lengths).tolist():
        group = order[ends[length - 1]:ends[length]]
        if length > LONG_FEATURE:
            whole = memoryview(data)
            found[group] = [zlib.crc32(whole[s:s + length]) for s in starts[group].tolist()]
            continue
        step = MATRIX_BYTES // length
        for at in range(0, len(group), step):
            some = group[at:at + step]
            matrix = data[np.arange(length)[:, None] + starts[some]]
            crc = np.full(len(some), 0xFFFFFFFF, np.uint32)
            for column in matrix:
                crc = _CRC_STEP[(crc ^ column) & 0xFF] ^ (crc >> 8)
            found[some] = ~crc
    return found


def feature_buckets(run: Run) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket and the text of every feature, in blocks."""
    starts, ends = run.words()
    of = np.repeat(np.arange(len(run)), run.per_text(starts))
    names = run.hashes(starts, ends, lower=True)
    # The words again, with exactly one space after each, so that every feature is one stretch of bytes.
    inside = LETTERS[run.data]
    inside[ends] = True
    data = run.lowered()[inside]
    ends = np.cumsum(ends - starts + 1) - 1
    data[ends] = _SPACE
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    for low in range(0, len(starts), BLOCK_WORDS):
        first = np.arange(low, min(low + BLOCK_WORDS, len(starts)))
        name, parts = names[first], []
        for more in range(MOST_WORDS):
            if more:
                there = first + more < len(starts)
                first, name = first[there], name[there]
                there = of[first] == of[first + more]
                first, name = first[there], name[there]
                name = mix(name + names[first + more] * np.uint64(2 * more + 1))
            parts.append((name, starts[first], ends[first + more], of[first]))
        name, begin, end, text = (np.concatenate(x) for x in zip(*parts, strict=True))
        _, one, place = np.unique(name, return_index=True, return_inverse=True)
        yield (crcs(data, begin[one], end[one] - begin[one]) % BUCKETS)[place], text


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.

    Tasks add up their own rows first, so the driver gets one number per bucket.
    """

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in runs(batch):
                for bucket, _ in feature_buckets(Run(part.column("text"))):
                    total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    result = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        result[row["bucket"]] = row["n"]
    return result


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to source, smoothed by one and in whole thousandths."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(doc_id: str) -> Column:
    """Gumbel noise in whole thousandths, fixed by the id."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(part)))


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, keep: list[str] | None = None) -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank``.

    ``target`` holds the texts to resemble. Of the documents with at least ``MIN_WORDS`` words,
    ``percent`` in a hundred are drawn, by the highest score; ties go to the smaller id. The others
    have a null rank. Null and empty texts have no features, weight 0 and are never drawn; if
    ``docs`` or ``target`` is empty, its counts are 0. Rows that repeat an id are ranked one by one.
    ``keep`` names the columns of ``docs`` to return, by default ``doc_id`` alone; a column named
    like an added one gives way to it.
    """
    gain = gains(feature_counts(docs), feature_counts(target))

    def weigh(part: pa.RecordBatch) -> dict:
        run = Run(part.column("text"))
        weight, n = np.zeros(len(run), np.int64), np.zeros(len(run), np.int64)
        for bucket, of in feature_buckets(run):
            n += np.bincount(of, minlength=len(run))
            weight += np.bincount(of, weights=gain[bucket], minlength=len(run)).astype(np.int64)
        return {"n_words": run.per_text(run.words()[0]), "n_features": n, "weight": weight}

    added = ("n_features", "weight", "score", "rank")
    kept = [c for c in (keep or ["doc_id"]) if c not in added]
    whole = docs.select(F.col("doc_id").alias("id"), "text", F.struct(*kept).alias("doc"))
    weighed = map_texts(whole, weigh, fields(*[(n, T.LongType()) for n in ("n_words", "n_features", "weight")]),
                        keep=["id", "doc"])
    scored = cut(weighed.withColumn("score", F.col("weight") + _noise("id")))
    some = F.col("n_words") >= MIN_WORDS
    ordered, n = number_rows(scored.where(some).withColumn("behind", -F.col("score")), ["behind", "id"])
    place = F.when(F.col("row") < percent * n // 100, F.col("row") + 1)
    columns = ["doc.*", "n_features", "weight", "score"]
    return ordered.select(*columns, place.alias("rank")).union(
        scored.where(~some).select(*columns, F.lit(None).cast("long").alias("rank")))
