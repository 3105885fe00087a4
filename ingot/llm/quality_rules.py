"""Quality rules: repetition and length limits, then how much a text reads like trusted ones.

Every text is a bag of hashed byte n-grams. Two multinomials over the hash buckets are counted on
all rows: one of the trusted documents, one of the whole corpus. A document's score is the mean
log-likelihood ratio of its n-grams under the two, so it does not depend on length, and every
document is held against the same fixed threshold: nothing is drawn at random.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.tables import small
from ingot.llm.text import PRINTED, Run, fields, map_texts, mix, runs, sums, windows

BUCKETS = 1 << 15
GRAM_BYTES = 3
THRESHOLD = -0.4
#: The trusted counts start from so many n-grams spread like the corpus, so few trusted texts say little.
PRIOR = 10_000
#: Largest log ratio of one n-gram, so that scores stay alike however large the corpus is.
LIMIT = 4.0
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

_MEASURES = [(n, T.LongType()) for n in
             ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]


def measures(run: Run) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    starts, ends = run.words(PRINTED)
    n_words = run.per_text(starts)
    begins_char = (run.data & 0xC0) != 0x80
    result = {"n_words": n_words,
              "word_chars": run.per_text(np.flatnonzero(begins_char & PRINTED[run.data])),
              "n_symbols": run.per_text(np.flatnonzero(SYMBOLS[run.data]))}

    line_starts, line_ends = run.lines()
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    of = np.repeat(np.arange(len(run)), run.per_text(line_starts))
    keys = run.hashes(line_starts, line_ends) ^ mix(of.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    result["n_dup_lines"] = np.bincount(of[again], minlength=len(run))

    grams, at = windows(run.hashes(starts, ends), n_words, REPEAT_WINDOW)
    of = np.repeat(np.arange(len(run)), n_words)
    _, place, seen = np.unique(grams ^ mix(of[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    at = at[seen[place] > 1]
    cover = np.zeros(len(of) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + REPEAT_WINDOW, -1)
    result["n_repeat_words"] = np.bincount(of[np.cumsum(cover[:-1]) > 0], minlength=len(run))
    return {k: v.astype(np.int64) for k, v in result.items()}


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray | None:
    """Log ratio of each bucket's share among trusted documents to its share in all of ``docs``.

    ``trusted`` holds a ``doc_id`` per trusted document. Each task adds up its rows first, so the
    shuffle carries at most one row per task and bucket, and the driver gets one per bucket.
    None if there is no trusted text.
    """
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    marked = docs.select("doc_id", "text").join(small(marks), "doc_id", "left").select("text", "trusted")

    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in runs(batch):
                found, per = Run(part.column("text")).grams(GRAM_BYTES, BUCKETS)
                good = part.column("trusted").is_valid().to_numpy(zero_copy_only=False)
                counts[0] += np.bincount(found, minlength=BUCKETS)
                counts[1] += np.bincount(found[np.repeat(good, per)], minlength=BUCKETS)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], names=["bucket", "n", "good"])

    total = (marked.mapInArrow(count, "bucket long, n long, good long")
             .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toPandas())
    if not total["good"].sum():
        return None
    counts = np.zeros((2, BUCKETS))
    counts[:, total["bucket"]] = total[["n", "good"]].to_numpy().T
    corpus = (counts[0] + 1) / (counts[0] + 1).sum()
    target = (counts[1] + PRIOR * corpus) / (counts[1].sum() + PRIOR)
    return np.clip(np.log(target / corpus), -LIMIT, LIMIT)


def apply_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                keep: list[str] | None = None) -> DataFrame:
    """Every document with its measures, its ``score`` and whether it is ``kept``.

    A document fails the base rules with under ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` percent of its words in repeated windows. Others are kept if their
    score reaches ``threshold``. Null and empty texts have no words and fail. If no trusted text
    exists, scores are null and the base rules decide alone. ``keep`` names the columns of
    ``docs`` to return, by default all; repeated rows are judged alike.
    """
    weights = ngram_weights(docs, trusted)

    def judge(part: pa.RecordBatch) -> dict:
        run = Run(part.column("text"))
        found = measures(run)
        failed = (found["n_words"] < MIN_WORDS) | (
            100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
        if weights is None:
            return found | {"score": pa.nulls(len(run), pa.float64()), "base_failed": failed, "kept": ~failed}
        buckets, per = run.grams(GRAM_BYTES, BUCKETS)
        score = sums(weights[buckets], per) / np.maximum(per, 1)
        return found | {"score": score, "base_failed": failed, "kept": ~failed & (score >= threshold)}

    return map_texts(docs, judge, fields(*_MEASURES, ("score", T.DoubleType()), ("base_failed", T.BooleanType()),
                                         ("kept", T.BooleanType())), keep=keep)
