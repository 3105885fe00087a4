"""A quality classifier made of a few readable rules over text statistics.

Small regression trees are boosted on labelled documents. Every path from a root to a node is a
rule: a conjunction of limits on statistics, such as ``repeated > 0.3 AND upper <= 0.2``. A
logistic regression with an L1 penalty keeps the rules that matter and weighs them. The rules and
weights are compiled into one Spark column expression that scores the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.quality_rules import measures
from ingot.llm.tables import labelled_sample
from ingot.llm.text import PRINTED, Run, fields, map_texts, mix

STATISTICS = ("words", "word_chars", "symbols", "repeated", "repeated_lines", "distinct", "upper", "bars",
              "exclamations", "digits", "stops", "line_words")
#: Most labelled documents to learn from; more do not change so few rules.
SAMPLE = 5000
TREES, DEPTH, SPLITS = 30, 3, 16
PENALTY = 0.002
CUTOFF = 0.3

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, above, limit)


def statistics(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    """``STATISTICS`` of each text, most of them as shares of its words; all 0 without words."""
    run = Run(part.column("text"))
    base = measures(run)
    words = np.maximum(base["n_words"], 1)
    share = lambda *chars: run.per_text(np.flatnonzero(np.isin(run.data, np.array(chars, np.uint8)))) / words
    between = lambda low, high: run.per_text(np.flatnonzero((run.data >= low) & (run.data <= high)))
    starts, ends = run.words(PRINTED)
    of = np.repeat(np.arange(len(run)), base["n_words"])
    _, first = np.unique(run.hashes(starts, ends) ^ mix(of.astype(np.uint64)), return_index=True)
    upper, lower = between(0x41, 0x5A), between(0x61, 0x7A)
    return {"words": base["n_words"].astype(float), "word_chars": base["word_chars"] / words,
            "symbols": base["n_symbols"] / words, "repeated": base["n_repeat_words"] / words,
            "repeated_lines": base["n_dup_lines"] / words, "distinct": np.bincount(of[first], minlength=len(run)) / words,
            "upper": upper / np.maximum(upper + lower, 1), "bars": share(0x7C), "exclamations": share(0x21),
            "digits": between(0x30, 0x39) / words, "stops": share(0x2E),
            "line_words": words / np.maximum(run.per_text(np.flatnonzero(run.data == 10)), 1)}


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a document's log odds are the bias plus the weights of the rules it meets."""

    bias: float
    rules: tuple[tuple[float, Rule], ...]

    def column(self) -> Column:
        """The score as a Spark expression over the statistics' columns."""
        odds = F.lit(self.bias)
        for weight, rule in self.rules:
            met = F.lit(True)
            for name, above, limit in rule:
                met &= (F.col(name) > limit) if above else (F.col(name) <= limit)
            odds += F.when(met, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _grow(x: np.ndarray, target: np.ndarray, rows: np.ndarray, limits: list[np.ndarray], depth: int,
          path: tuple, found: set, fitted: np.ndarray) -> None:
    """Split ``rows`` where the squared error falls most, and note the path to every node."""
    if path:
        found.add(tuple(sorted(path)))
    best = None
    if depth and len(rows) >= 20:
        total, n = target[rows].sum(), len(rows)
        for k, cuts in enumerate(limits):
            above = x[rows, k][:, None] > cuts
            count, part = above.sum(0), target[rows] @ above
            fine = (count >= 5) & (n - count >= 5)
            gain = np.where(fine, part**2 / np.maximum(count, 1) + (total - part)**2 / np.maximum(n - count, 1), -np.inf)
            if len(gain) and (best is None or gain.max() > best[0]):
                best = (gain.max(), k, cuts[gain.argmax()])
        if best and best[0] <= total**2 / n + 1e-9:
            best = None
    if best is None:
        fitted[rows] = target[rows].mean()
        return
    _, k, limit = best
    above = x[rows, k] > limit
    for side in (True, False):
        _grow(x, target, rows[above == side], limits, depth - 1, (*path, (k, side, float(limit))), found, fitted)


def _lasso(met: np.ndarray, y: np.ndarray, penalty: float, steps: int = 800) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty on all weights but the bias (accelerated proximal steps)."""
    design = np.column_stack([np.ones(len(y)), met])
    rate = 4 * len(y) / np.linalg.norm(design, 2)**2
    w = ahead = np.zeros(design.shape[1])
    pace = 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ ahead))
        new = ahead - rate * design.T @ (p - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / next_pace * (new - w)
        w, pace = new, next_pace
    return w[0], w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 11) -> RuleModel:
    """Rules for columns ``STATISTICS`` of ``x`` and labels 0 or 1; without both labels, a constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    constant = RuleModel(float(np.log(share / (1 - share))), ())
    if len(set(y.tolist())) < 2:
        return constant
    random = np.random.default_rng(seed)
    limits = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, SPLITS + 2)[1:-1])) for k in range(x.shape[1])]
    odds, paths = np.full(len(y), constant.bias), set()
    for _ in range(TREES):
        some = [c if random.random() < 0.6 else c[:0] for c in limits]
        fitted = np.zeros(len(y))
        _grow(x, y - 1 / (1 + np.exp(-odds)), np.arange(len(y)), some, DEPTH, (), paths, fitted)
        odds += 1.5 * fitted
    ordered = sorted(paths)
    if not ordered:
        return constant
    met = np.column_stack([np.all([(x[:, k] > c) == above for k, above, c in path], axis=0) for path in ordered])
    bias, weights = _lasso(met.astype(float), y, PENALTY)
    return RuleModel(float(bias), tuple(
        (float(w), tuple((STATISTICS[k], above, c) for k, above, c in path))
        for w, path in zip(weights, ordered, strict=True) if abs(w) > 1e-6))


def _with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    return map_texts(docs, statistics, fields(*[(n, T.DoubleType()) for n in STATISTICS]), keep=keep)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> RuleModel:
    """Learn from at most ``sample`` of the ``labels`` (``doc_id`` and ``label``, 1 for good)."""
    rows = labelled_sample(docs, labels, sample)
    known = _with_statistics(rows, ["doc_id", "label"]).orderBy("doc_id", "label").toPandas()
    return fit_rules(known[list(STATISTICS)].to_numpy(float), known["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher for better texts.

    Null and empty texts are scored by their statistics, which are all 0. ``keep`` names the columns of
    ``docs`` to return, by default all but one called ``score``.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    inner = {c: f"_in_{i}" for i, c in enumerate(kept)}  # no input column can hide a statistic
    read = docs.select("text", *[F.col(c).alias(n) for c, n in inner.items()])
    scored = _with_statistics(read, list(inner.values()))
    return scored.select(*[F.col(n).alias(c) for c, n in inner.items()], model.column().alias("score"))
