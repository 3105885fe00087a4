"""Language identification by averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed three-byte subwords, followed by one linear layer.
Both are trained by stochastic gradient descent on a bounded sample. Once trained, each bucket's
embedding is folded into the layer, so scoring adds up one small row per subword. A temperature
fitted on rows set aside makes the scores probabilities, and the same rows give the score below
which a prediction is marked as unsure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.tables import labelled_sample
from ingot.llm.text import Run, fields, map_texts, sums

BUCKETS = 1 << 13
SUBWORD = 3
WIDTH = 16
#: Most labelled documents to learn from.
SAMPLE = 3000
EPOCHS, BATCH, RATE = 10, 32, 2.0
ACCURACY = 0.99
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    votes: np.ndarray  # a row per bucket, a column per language
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0  # below this score a prediction is unsure

    def scores(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probabilities (a row per text) from the texts' subword buckets."""
        return _softmax((sums(self.votes[grams], counts) / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_languages(bags: list[tuple[np.ndarray, np.ndarray]], names: list[str], seed: int = 5) -> LanguageModel:
    """Train on (buckets, shares) of texts and their languages; each fifth text calibrates."""
    languages = tuple(sorted(set(names)))
    y = np.searchsorted(languages, names)
    x = np.zeros((len(bags), BUCKETS), np.float32)
    for row, (buckets, shares) in zip(x, bags, strict=True):
        row[buckets] = shares
    random = np.random.default_rng(seed)
    held = np.arange(len(y)) % 5 == 4
    learn = np.flatnonzero(~held)
    embed = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = random.permutation(learn)
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            hidden = x[rows] @ embed
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            used = np.flatnonzero(x[rows].any(axis=0))
            embed[used] -= rate * 50 * (x[np.ix_(rows, used)].T @ (error @ layer.T))
            layer -= rate * hidden.T @ error
            bias -= rate * 0.1 * error.sum(axis=0)
    votes = (embed @ layer).astype(np.float64)
    if not held.any():
        return LanguageModel(languages, votes, bias)
    logits, truth = x[held] @ votes + bias, y[held]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.2, 10, 60), key=loss))
    sure = _softmax(logits / temperature)
    order = np.argsort(-sure.max(axis=1))
    right = np.cumsum((sure.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
    fine = np.flatnonzero(right >= ACCURACY)
    least = float(sure.max(axis=1)[order[fine[-1]]]) if len(fine) else 1.0
    return LanguageModel(languages, votes, bias, temperature, least)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from at most ``sample`` of the ``labels`` (``doc_id`` and ``label``, a language); None without any."""

    def bag(part: pa.RecordBatch) -> dict:
        grams, counts = Run(part.column("text")).grams(SUBWORD, BUCKETS, lower=True)
        ends = np.cumsum(counts)
        found = [np.unique(grams[e - n:e], return_counts=True) for e, n in zip(ends, counts, strict=True)]
        return {"buckets": pa.array([b for b, _ in found], pa.list_(pa.int64())),
                "shares": pa.array([c / max(1, c.sum()) for _, c in found], pa.list_(pa.float64()))}

    kept = fields(("buckets", T.ArrayType(T.LongType())), ("shares", T.ArrayType(T.DoubleType())))
    rows = map_texts(labelled_sample(docs, labels, sample), bag, kept, keep=["doc_id", "label"]).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").toPandas()
    if not len(rows):
        return None
    return fit_languages(list(zip(rows["buckets"], rows["shares"], strict=True)), rows["label"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1, and whether it is ``sure``.

    Null texts, texts without a letter, and all texts if there is no model are ``und`` with score 0.
    """
    added = fields(("lang_pred", T.StringType()), ("score", T.DoubleType()), ("sure", T.BooleanType()))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]

    def predict(part: pa.RecordBatch) -> dict:
        known = part.column("_lettered").to_numpy(zero_copy_only=False)
        if model is None:
            known = np.zeros(len(part), bool)
            best, score = known.astype(int), np.zeros(len(part))
        else:
            scores = model.scores(*Run(part.column("text")).grams(SUBWORD, BUCKETS, lower=True))
            best, score = scores.argmax(axis=1), np.where(known, scores.max(axis=1), 0.0)
        return {"lang_pred": pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                                      pa.string()),
                "score": score, "sure": known & (score >= (model.least if model else 1))}

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return map_texts(docs.withColumn("_lettered", lettered), predict, added, keep=kept, also=["_lettered"])
