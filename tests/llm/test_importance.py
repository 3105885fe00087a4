"""Drawing by likeness to a target, against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

from ingot.llm import importance
from tests.llm.samples import ODD, frame, prose, words


def _features(text):
    found = words(text)
    return [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def _bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def _by_hand(texts, target, percent):
    source = Counter(_bucket(f) for t in texts for f in _features(t))
    wanted = Counter(_bucket(f) for t in target for f in _features(t))
    every, all_wanted = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, text in enumerate(texts):
        features = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * every / ((source[b] + 1) * all_wanted)))
                     for b in map(_bucket, features))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(features), weight, score, None])
    able = sorted((r for r in rows if len(words(texts[r[0]])) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return [tuple(r) for r in rows]


def test_draw_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_WORDS", 1000)
    texts = [prose(i, 15 + i) for i in range(60)] + ODD + [prose(3, 40)] * 3 + ["y" * 700 + " " + prose(7, 30)]
    target = [prose(i, 30) for i in range(40, 45)] + [None, ""]
    for percent in (5, 50):
        drawn = importance.draw(frame(spark, texts, row="1", rank="2", doc="3"), frame(spark, target), percent)
        assert sorted(map(tuple, drawn.collect())) == _by_hand(texts, target, percent)


def test_nothing_to_draw_or_to_resemble(spark):
    docs = frame(spark, [prose(i, 30) for i in range(20)])
    assert importance.draw(docs.where("false"), docs).count() == 0
    rows = importance.draw(docs, docs.where("false"), keep=["doc_id", "text"]).collect()
    assert len(rows) == 20 and sum(r["rank"] is not None for r in rows) == 1
