"""Trades booked at an implausible price, found by an isolation forest."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.functions.dates import as_date

TREES = 100
TREE_ROWS = 256
FIT_ROWS = 20_000  # the forest and its threshold are learned from at most this many earlier trades
PLAUSIBLE = 0.02   # a price this close to spot is ordinary
FALSE_ALARMS = 0.005


def _mean_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random tree isolates one of ``n`` points."""
    n = np.asarray(n, dtype=float)
    more = np.maximum(n, 2)
    return np.where(n <= 1, 0.0, np.where(n == 2, 1.0, 2 * (np.log(more - 1) + np.euler_gamma) - 2 * (more - 1) / more))


@dataclass(frozen=True)
class Forest:
    """Trees as flat arrays. A row moves from a node to ``child``, or to the one after it if its value is not
    below ``cut``; a leaf leads to itself and holds the path's length."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    length: np.ndarray
    levels: int
    usual: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for rows that fewer random cuts set apart."""
        at = np.tile(self.roots, (len(rows), 1))
        line = np.arange(len(rows))[:, None]
        for _ in range(self.levels):
            at = self.child[at] + (rows[line, self.feature[at]] >= self.cut[at])
        return 2.0 ** (-self.length[at].mean(axis=1) / self.usual)


def fit_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Grow every tree on its own draw of ``tree_rows`` rows by random cuts through random features."""
    draw = np.random.default_rng(seed)
    size = min(tree_rows, len(rows))
    levels = max(1, int(np.ceil(np.log2(max(size, 2)))))
    feature, cut, child, length, roots = [], [], [], [], []

    def add() -> int:
        feature.append(0), cut.append(np.inf), child.append(len(child)), length.append(0.0)
        return len(child) - 1

    for _ in range(trees):
        roots.append(add())
        grow = [(roots[-1], rows[draw.choice(len(rows), size, replace=False)], 0)]
        while grow:
            node, part, depth = grow.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            open_features = np.flatnonzero(high > low)
            if depth == levels or not len(open_features):
                length[node] = depth + float(_mean_depth(len(part)))
                continue
            f = int(draw.choice(open_features))
            feature[node], cut[node] = f, draw.uniform(np.nextafter(low[f], high[f]), high[f])
            child[node], right = add(), add()
            below = part[:, f] < cut[node]
            grow += [(child[node], part[below], depth + 1), (right, part[~below], depth + 1)]
    return Forest(np.array(roots), np.array(feature), np.array(cut), np.array(child), np.array(length), levels,
                  max(float(_mean_depth(size)), 1.0))


def _deviation() -> Column:
    """Trade price / spot − 1; 0, so ordinary, for a trade without a spot above 0."""
    spot = F.col("spot_at_trade").cast("double")
    return F.coalesce(F.when(spot > 0, F.col("trade_price").cast("double") / spot - 1), F.lit(0.0))


def price_anomalies(trades: DataFrame, split: str | dt.date, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score the trades dated ``split`` or later by a forest learned from the earlier ones.

    Adds ``anomaly_score`` (0 to 1) and ``is_anomaly`` to the trades' columns. The forest sees how far a
    price lies from the spot at the trade, with and without its sign. The threshold is the score that
    0.5% of the earlier trades within 2% of spot exceed, so scored trades don't move it. Both come from
    ``fit_rows`` earlier trades, drawn by a hash of their terms, so the same trades give the same flags.
    Scoring runs in batches on the executors. Without earlier trades, all score 0 and none is flagged.
    """
    day, deviation = F.lit(as_date(split)), _deviation()
    terms = F.xxhash64("trade_date", "symbol", "buy_sell", "counterparty", "trader", "quantity", "trade_price", "spot_at_trade")
    sample = (trades.filter(F.col("trade_date") < day).select(deviation.alias("d"), terms.alias("h"))
              .orderBy("h", "d").limit(fit_rows).toPandas()["d"].to_numpy(dtype=float))
    later = trades.filter(F.col("trade_date") >= day)
    if not len(sample):
        return later.withColumn("anomaly_score", F.lit(0.0)).withColumn("is_anomaly", F.lit(False))
    forest = fit_forest(np.column_stack([sample, np.abs(sample)]))
    ordinary = sample[np.abs(sample) <= PLAUSIBLE]
    known = forest.score(np.column_stack([ordinary, np.abs(ordinary)])) if len(ordinary) else np.array([0.5])
    threshold = float(np.quantile(known, 1 - FALSE_ALARMS, method="higher"))

    @F.pandas_udf("double")
    def score(d: pd.Series) -> pd.Series:
        values = d.to_numpy(dtype=float)
        return pd.Series(forest.score(np.column_stack([values, np.abs(values)])))

    return (later.withColumn("anomaly_score", score(deviation))
            .withColumn("is_anomaly", F.col("anomaly_score") > threshold))
