"""Near-duplicate documents by weighted min-hashing of their word shingles.

A text is a multiset of five-word shingles. Each shingle owns a random Poisson process over time
and weight, the same in every text, and shows the points whose weight level its count reaches.
Weights are cut into doubling blocks (1, 2, 3-4, 5-8, ...), each with a process of its own whose
points are then spread over the block's levels, so a shingle repeated a thousand times costs
about ten blocks. The earliest point in each of a signature's components agrees between two texts
with a chance equal to their weighted Jaccard similarity, without bias. Points are only made up
to a time at which nearly every component is filled; texts with a gap go on from there.

Signatures are cut into bands. Texts that agree in a band share a bucket. Twice, every text is
compared with one hub of its buckets, the one that it shares most of them with, so there are never
more pairs than texts. Pairs are verified on the whole texts, and verified links are joined into
classes. Texts that are already in one class are not compared again.

A text may be linked to others than its hubs. So the texts of buckets that still hold several classes
are joined exactly: with the shingles of all texts in one order, rarest first, two similar texts share
one of their first few. Only pairs that could still share enough are verified. A short bit map of each text
tells how many shingles two texts differ in at least, so the many loosely similar texts of one template are
not paired with each other. Before that, each such text is compared with the one of a few that its bit map is
nearest to, so that texts left over by a large class join it without being paired with all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.components import components
from ingot.llm.tables import cut, small, without
from ingot.llm.text import Run, fields, map_texts, mix, runs, windows

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS_PER_BAND = 5
SIZE = BANDS * ROWS_PER_BAND

_LEVEL = np.uint64(0xA0761D6478BD642F)
_LEVELS = mix(np.arange(64, dtype=np.uint64) * _LEVEL)
_POINT = np.uint64(0xE7037ED1A0B428DB)
#: Counters for how common shingles are. Shingles that share one are only taken for more common than they are.
_COUNTERS = 1 << 21
#: 64-bit words of a text's bit map.
_MAP_WORDS = 16


def shingles(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of each text in order, and the index of their texts."""
    starts, ends = run.words()
    counts = run.per_text(starts)
    found, first = windows(run.hashes(starts, ends, lower=True), counts, SHINGLE)
    return found, np.searchsorted(np.cumsum(counts), first, "right")


def _points(keys: np.ndarray, rate: np.ndarray, until: np.ndarray):
    """Batches of (owner, time, random bits) of the Poisson processes seeded by ``keys``."""
    owner, time = np.arange(len(keys)), np.zeros(len(keys))
    done, step = 0, 1
    while len(owner):
        number = np.arange(done, done + step, dtype=np.uint64) * _POINT
        bits = mix(keys[owner][:, None] + number)
        gaps = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / rate[owner][:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        early = times <= until[owner][:, None]
        row, _ = np.nonzero(early)
        yield owner[row], times[early], mix(bits[early])
        on = early[:, -1]
        owner, time = owner[on], times[on, -1]
        done, step = done + step, min(2 * step, 256)


def signatures(run: Run) -> np.ndarray:
    """A row of ``SIZE`` hashes for each text; all zero for a text without words."""
    found, of = shingles(run)
    _, first, weight = np.unique(found ^ mix(of.astype(np.uint64)), return_index=True, return_counts=True)
    found, of = found[first], of[first]
    total = np.bincount(of, weights=weight, minlength=len(run))
    result = np.zeros((len(run), SIZE), np.uint64)
    until = (np.log(SIZE) + 4) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        earliest = np.full(len(run) * SIZE, np.inf)
        low, width = 0, 1
        while True:
            reach = np.flatnonzero((weight > low) & open_texts[of])
            if not len(reach):
                break
            keys = mix(found[reach] + _LEVELS[low.bit_length()])
            for owner, time, bits in _points(keys, np.full(len(reach), float(width * SIZE)), until[of[reach]]):
                element = reach[owner]
                level = low + 1 + ((bits >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
                seen = level <= weight[element]
                slot = of[element[seen]] * SIZE + (bits[seen] % np.uint64(SIZE)).astype(np.int64)
                time, bits = time[seen], bits[seen]
                np.minimum.at(earliest, slot, time)
                first_now = earliest[slot] == time
                result.reshape(-1)[slot[first_now]] = bits[first_now]
            low, width = low + width, max(1, low + width)
        gaps = np.isinf(earliest).reshape(len(run), SIZE).any(axis=1)
        open_texts &= gaps
        until = until * 2
    return result


def _sign(part: pa.RecordBatch) -> dict:
    signed = signatures(Run(part.column("text")))
    some = signed.any(axis=1)
    bands = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS_PER_BAND):
        bands = mix(bands * _LEVEL + signed[:, i::ROWS_PER_BAND])
    offsets = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))]).astype(np.int32)
    return {"bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[some].reshape(-1).view(np.int64)))}


def overlap(part: pa.RecordBatch) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of ``text`` and ``other``, row by row."""
    seen, totals = [], []
    for name in ("text", "other"):
        found, of = shingles(Run(part.column(name)))
        key, first, n = np.unique(found ^ mix(of.astype(np.uint64)), return_index=True, return_counts=True)
        seen.append((key, n, of[first]))
        totals.append(np.bincount(of, minlength=len(part)))
    (a, n_a, of), (b, n_b, _) = seen
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(of[i], weights=np.minimum(n_a[i], n_b[j]), minlength=len(part))
    return shared / np.maximum(totals[0] + totals[1] - shared, 1)


def _shared_buckets(banded: DataFrame) -> DataFrame:
    """The members (``node``) of buckets that hold several texts, each with the bucket's smallest (``first``)."""
    buckets = (banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
               .where("first <> last").drop("last"))
    return banded.join(buckets, "band")


def _nearest(met: DataFrame) -> DataFrame:
    """One pair for each text of ``met``: with the ``hub`` that it shares most buckets with."""
    shared = met.where("label <> hub.label").groupBy("node", "label", "hub").agg(F.count("*").alias("n"))
    return (shared.groupBy("node", "label").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub"))
            .select(F.struct("node", "label").alias("text"), "hub"))


def _varied_hubs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of a text and a hub of another class in the same bucket.

    The hubs are the members nearest to and farthest from the bucket's own hash by exclusive or.
    They differ from bucket to bucket, so a text of a large group may meet many others. Buckets of two
    texts have no other hub than before.
    """
    known = members.join(labels, "node").select("band", "node", "label")
    placed = F.struct(F.col("node").bitwiseXOR(F.col("band")).alias("place"), "node", "label")
    hubs = (known.groupBy("band").agg(F.min(placed).alias("one"), F.max(placed).alias("two"), F.count("*").alias("n"),
                                      (F.min("label") < F.max("label")).alias("mixed"))
            .where("mixed and n > 2"))
    return _nearest(known.join(hubs, "band").select("node", "label", F.explode(F.array("one", "two")).alias("hub"))
                    .select("node", "label", F.struct("hub.node", "hub.label").alias("hub")))


def _elements(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text as a set, in which the n-th copy of one is an element of its own, and their texts."""
    found, of = shingles(run)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    place = np.arange(len(found))
    copy = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(found + copy.astype(np.uint64) * _LEVEL), of


def _bit_maps(found: np.ndarray, of: np.ndarray, texts: int) -> np.ndarray:
    """A bit map per text, in which each of its elements turns one bit over.

    What two texts share cancels out, so their maps differ in no more bits than the texts in elements.
    """
    bit = found >> np.uint64(64 - (64 * _MAP_WORDS - 1).bit_length())
    word = of * _MAP_WORDS + (bit >> np.uint64(6)).astype(np.int64)
    result = np.zeros(texts * _MAP_WORDS, np.uint64)
    np.bitwise_xor.at(result, word, np.uint64(1) << (bit & np.uint64(63)))
    return result


def _element_counts(texts: DataFrame) -> np.ndarray:
    """How many elements of all texts fall to each counter."""

    def count(batches):
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for part in runs(batch):
                found, _ = _elements(Run(part.column("text")))
                np.add.at(total, found % np.uint64(_COUNTERS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = (texts.select("text").mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").toArrow())
    result = np.ones(_COUNTERS, np.int64)
    result[found["counter"].to_numpy()] = found["n"].to_numpy()
    return result


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """The elements of each text of which similar texts share one, with the number of elements from there on.

    Each comes with the ``size`` and the bit map (``bits``) of its text.
    """
    common = texts.sparkSession.sparkContext.broadcast(_element_counts(texts))

    def choose(part: pa.RecordBatch) -> dict:
        found, of = _elements(Run(part.column("text")))
        n = common.value[found % np.uint64(_COUNTERS)]
        order = np.lexsort((found, n, of))
        found, n, of = found[order], n[order], of[order]
        size = np.bincount(of, minlength=len(part))
        left = np.cumsum(size)[of] - np.arange(len(found))
        chosen = (left >= SIMILARITY * size[of] - 1e-6) & (n > 1)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(of[chosen], minlength=len(part)))]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x[chosen].view(np.int64))) for x in (found, left)]
        maps = pa.array(_bit_maps(found, of, len(part)).view(np.int64))
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * _MAP_WORDS), maps)
        return {"size": size, "bits": bits, "elements": lists[0], "left": lists[1]}

    longs = T.ArrayType(T.LongType())
    chosen = map_texts(texts, choose, fields(("size", T.LongType()), ("bits", longs), ("elements", longs), ("left", longs)),
                       keep=["node", "label"])
    return (chosen.select("node", "label", "size", "bits", F.explode(F.arrays_zip("elements", "left")).alias("at"))
            .select("node", "label", "size", "bits", F.col("at.elements").alias("element"), F.col("at.left").alias("left")))


def _rest(docs: DataFrame, members: DataFrame, labels: DataFrame, hubs: bool = False) -> DataFrame:
    """All pairs that may be similar enough among texts whose buckets still hold several classes.

    A pair is found at its first shared element. From there on the shorter text must hold more of its
    elements than the longer one, so it is looked up by fewer. What a whole group of texts has in
    common comes last in each and is seldom among those. Where it is, the bit maps tell most pairs that
    differ too much.

    With ``hubs``, each text only meets two texts for each of its elements, and is paired with the one
    of them whose bit map differs least.
    """
    known = members.join(labels, "node").select("band", "node", "label")
    mixed = known.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    nodes = cut(known.join(mixed.select("band"), "band").select("node", "label").distinct())
    texts = cut(docs.select(F.col("doc_id").alias("node"), "text").join(small(nodes), "node"))
    rare = cut(_rare_shingles(texts))
    place = F.col("node").bitwiseXOR(F.col("element"))  # differs from element to element, so the hubs do too
    several = rare.groupBy("element").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                          F.min(place).alias("one"), F.max(place).alias("two")).where("low < high")
    share = SIMILARITY / (1 + SIMILARITY)  # of both texts' elements that similar texts have in common
    differing = " + ".join(f"bit_count(one.bits[{i}] ^ two.bits[{i}])" for i in range(_MAP_WORDS))
    alike = (f"one.element = two.element and one.label <> two.label "
             f"and {differing} <= {1 - 2 * share} * (one.size + two.size) + 1e-6")
    pair = F.struct("one.node", "one.label").alias("text"), F.struct("two.node", "two.label").alias("hub")
    if hubs:
        met = rare.join(several.select("element", "one", "two"), "element").where(place.isin(F.col("one"), F.col("two")))
        near = rare.alias("one").join(met.drop("one", "two").alias("two"), F.expr(alike))
        return (near.select(*pair, F.expr(differing).alias("differing"))
                .groupBy("text").agg(F.min_by("hub", F.struct("differing", "hub")).alias("hub")))
    rare = rare.join(several.select("element"), "element", "left_semi")
    one, two = rare.where(f"left >= {2 * share} * size - 1e-6").alias("one"), rare.alias("two")
    return one.join(two, F.expr(
        f"{alike} and struct(one.size, one.node) < struct(two.size, two.node) "
        f"and least(one.left, two.left) >= {share} * (one.size + two.size) - 1e-6")).select(*pair)


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    used = cut(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = cut(docs.select("doc_id", "text").join(small(used), "doc_id", "left_semi"))
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"))
    return map_texts(both, lambda part: {"similarity": overlap(part)}, fields(("similarity", T.DoubleType())),
                     keep=pairs.columns, also=["other"]).where(F.col("similarity") >= SIMILARITY)


def _join_classes(docs: DataFrame, pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` after joining the classes of all ``pairs`` of a text and a hub that are similar enough.

    Both ends of a pair are structs of ``node`` and ``label``. They are of different classes, as a
    link within one would change nothing.
    """
    pairs = pairs.select(F.least("text", "hub").alias("one"), F.greatest("text", "hub").alias("two")).distinct().select(
        F.col("one.node").alias("a"), F.col("two.node").alias("b"),
        F.col("one.label").alias("a_class"), F.col("two.label").alias("b_class"))
    links = _verified(docs, cut(pairs))
    joined = components(links.select(F.col("a_class").alias("a"), F.col("b_class").alias("b")))
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("whole"))
    return cut(labels.join(joined, "label", "left").select("node", F.coalesce("whole", "label").alias("label")))


def find_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: the smallest id among its near-duplicates.

    Equal texts are one class. Different texts are linked if the similarity of their shingle
    multisets is ``SIMILARITY`` or more, and classes follow chains of links. Null texts and texts
    without words are alike only if equal and not null. Rows that share an id are one document; a
    row without an id gets no class.
    """
    read = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest"))
    signed = cut(map_texts(read, _sign, fields(("bands", T.ArrayType(T.LongType()))), keep=["doc_id", "digest"]))

    known = signed.where("doc_id is not null")
    copies = known.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last")).where("node <> last").drop("last")
    signed = signed.join(copies, "digest", "left").select(
        "doc_id", F.coalesce("node", "doc_id").alias("node"), "bands")
    banded = signed.where("doc_id = node").select("node", F.explode("bands").alias("band"))
    members = cut(_shared_buckets(banded))

    labels = cut(members.select("node", F.col("node").alias("label")).distinct())
    firsts = _nearest(members.select("node", F.col("node").alias("label"),  # each text is still its own class
                                     F.struct(F.col("first").alias("node"), F.col("first").alias("label")).alias("hub")))
    labels = _join_classes(docs, firsts, labels)
    labels = _join_classes(docs, _varied_hubs(members, labels), labels)
    labels = _join_classes(docs, _rest(docs, members, labels, hubs=True), labels)
    labels = _join_classes(docs, _rest(docs, members, labels), labels)
    return signed.join(labels, "node", "left").select("doc_id", F.coalesce("label", "node").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id."""
    return without(docs, find_classes(docs).where("doc_id <> class_id"))
