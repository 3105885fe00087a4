"""Repair of conversations whose turns were lost, doubled, cut off or given to the wrong speaker.

A well-formed conversation is an optional system turn followed by pairs of a user and an assistant
turn. The cheapest edits that lead there are a shortest path through the four states of that form.
Each kind of row (its speaker and fault) is a small min-plus matrix over the states, and a stretch
of rows is the product of its rows' matrices.

Conversations repeat the same stretches over and over. So all rows of a partition are compressed by
one grammar: the most frequent pair of neighbouring symbols becomes a new symbol, again and again.
Each rule's matrix is computed once from those of its two parts, whatever the number of conversations
that hold it. An entry keeps only its cost, its rank among ties and the state between the two parts;
these states form a rope from which the edits are read back.
"""

from __future__ import annotations

import hashlib
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.text import BATCH_BYTES

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1
#: Pairs that become rules one by one, most frequent first. Rarer ones are joined level by level; results are the same.
FREQUENT_RULES = 256
LEAST_USES = 4

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_SPEAK = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_NAMES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 40
#: Kinds of rows: 0 must be deleted; then one for each speaker (system, user, assistant, other), whole and cut off.
_SPEAKERS = "sua?"
_KINDS = 1 + 2 * len(_SPEAKERS)
_LEGAL = [_SPEAKERS.index(a) * 4 + _SPEAKERS.index(b) for a, b in ("su", "ua", "au")]
_CUT_OFF, _BLANK = 1, 2
_BLANKS = " \t\n\x0b\x0c\r"
_ORDER = ["conv_id", "turn", "role", "head", "key"]


def _inserts(state: int) -> dict[int, list[str]]:
    """The turns to insert from ``state`` to each state that can be reached so."""
    found, at = {state: []}, state
    while True:
        speaker = next(x for x in "ua" if (at, x) in _SPEAK)
        nearer = _SPEAK[at, speaker]
        if nearer in found:
            return found
        found[nearer] = [*found[at], speaker]
        at = nearer


def _row_edits(kind: int) -> dict[tuple[int, int], tuple[int, str, list[str], str | None]]:
    """The cheapest edits of one row between two states: cost, letters, inserted speakers and new speaker."""
    best = {}
    speaker, cut_off = (None, 0) if kind == 0 else (_SPEAKERS[(kind - 1) // 2], (kind - 1) % 2 * CUT_OFF_COST)
    for start in range(4):
        for state, before in _inserts(start).items():
            ways = [(state, DELETE, None, 0)]
            if speaker:
                ways += [(_SPEAK[state, x], REROLE, x, cut_off) for x in "ua" if (state, x) in _SPEAK]
                if (state, speaker) in _SPEAK:
                    ways.append((_SPEAK[state, speaker], KEEP, speaker, cut_off))
            for end, letter, new, more in ways:
                way = (COSTS[INSERT] * len(before) + COSTS[letter] + more, INSERT * len(before) + letter, before, new)
                if (start, end) not in best or way[:2] < best[start, end][:2]:
                    best[start, end] = way
    return best


_EDITS = [_row_edits(kind) for kind in range(_KINDS)]
#: The turns still missing after the last row, by state.
_ENDS = {state: _inserts(state)[end] for state, end in ((0, 0), (1, 3), (2, 3), (3, 3))}


class Grammar:
    """Rules over row kinds, each with its min-plus matrix of the four states.

    Two edit sequences of the same rows that start in one state and end in different ones are never
    the beginning of one another, as each ends with the edit of the last row. So ties are settled by
    the ranks of the parts alone, without reading the edits.
    """

    def __init__(self):
        self.cost = np.full((_KINDS, 4, 4), _NEVER)
        self.rank = np.full((_KINDS, 4, 4), 4)
        self.between = np.zeros((_KINDS, 4, 4), np.int8)
        self.parts = np.zeros((_KINDS, 2), np.int64)
        for kind, start in product(range(_KINDS), range(4)):
            ways = sorted((letters, end, cost) for (s, end), (cost, letters, *_) in _EDITS[kind].items() if s == start)
            for rank, (_, end, cost) in enumerate(ways):
                self.cost[kind, start, end], self.rank[kind, start, end] = cost, rank

    def __len__(self) -> int:
        return len(self.cost)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """New symbols for pairs of symbols."""
        cost = self.cost[left][:, :, :, None] + self.cost[right][:, None, :, :]
        rank = self.rank[left][:, :, :, None]
        between = np.argmin(cost * 8 + rank, axis=2)
        cost = np.minimum(np.take_along_axis(cost, between[:, :, None, :], axis=2)[:, :, 0], _NEVER)
        order = (np.take_along_axis(self.rank[left], between, axis=2) * 8
                 + np.take_along_axis(self.rank[right], between, axis=1))
        order = np.where(cost < _NEVER, order, 64 + np.arange(4))
        new = len(self) + np.arange(len(left))
        self.cost = np.concatenate([self.cost, cost])
        self.rank = np.concatenate([self.rank, np.argsort(np.argsort(order, axis=2), axis=2)])
        self.between = np.concatenate([self.between, between.astype(np.int8)])
        self.parts = np.concatenate([self.parts, np.stack([left, right], axis=1)])
        return new

    def compress(self, symbols: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One symbol for each conversation with rows, and the conversation; ``of`` ascends."""
        for _ in range(FREQUENT_RULES):
            size = len(self)
            pairs = np.where(of[1:] == of[:-1], symbols[:-1] * size + symbols[1:], size * size)
            uses = np.bincount(pairs, minlength=1)[:size * size]
            if not len(uses) or uses.max() < LEAST_USES:
                break
            pair = int(uses.argmax())
            at = np.flatnonzero(pairs == pair)
            if pair // size == pair % size:  # of overlapping pairs, take every other one
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.add(np.array([pair // size]), np.array([pair % size]))[0]
            symbols, of = np.delete(symbols, at + 1), np.delete(of, at + 1)
        while (again := of[1:] == of[:-1]).any():
            first = np.concatenate([[True], ~again])
            place = np.arange(len(of))
            place -= np.maximum.accumulate(np.where(first, place, 0))
            at = np.flatnonzero((place[:-1] % 2 == 0) & again)
            size = len(self)
            pairs, which = np.unique(symbols[at] * size + symbols[at + 1], return_inverse=True)
            symbols[at] = self.add(pairs // size, pairs % size)[which]
            symbols, of = np.delete(symbols, at + 1), np.delete(of, at + 1)
        return symbols, of

    def edits(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Kind, state before and state after of each row below ``symbols``, which start in state 0."""
        starts = np.zeros_like(ends)
        while (pair := symbols >= _KINDS).any():
            between = self.between[symbols, starts, ends]
            size = np.where(pair, 2, 1)
            left = np.cumsum(size) - size
            right = (left + 1)[pair]
            whole = symbols
            symbols, starts, ends = np.repeat(symbols, size), np.repeat(starts, size), np.repeat(ends, size)
            symbols[left[pair]], symbols[right] = self.parts[whole[pair]].T
            ends[left[pair]] = starts[right] = between[pair]
        return symbols, starts, ends


def plan(kinds: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest repair of ``n`` conversations whose rows, in order, have the given kinds.

    Returns the cost and last state of each conversation, and the state before and after each row.
    """
    grammar = Grammar()
    symbols, there = grammar.compress(kinds.astype(np.int64), of.copy())
    closing = np.array([COSTS[INSERT] * len(_ENDS[state]) for state in range(4)])
    total = grammar.cost[symbols, 0] + closing
    last = np.argmin(total * 8 + grammar.rank[symbols, 0], axis=1)
    cost, state = np.zeros(n, np.int64), np.zeros(n, np.int64)
    cost[there], state[there] = total[np.arange(len(last)), last], last
    _, starts, ends = grammar.edits(symbols, last)
    return cost, state, starts, ends


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value starts a new run; neighbouring nulls are equal."""
    if not len(column):
        return np.zeros(0, bool)
    one, two = column.slice(0, len(column) - 1), column.slice(1)
    differ = pc.coalesce(pc.not_equal(one, two), pc.xor(one.is_null(), two.is_null()))
    return np.concatenate([[True], differ.to_numpy(zero_copy_only=False)])


def _gaps(turns: pa.Array, of: np.ndarray, n: int) -> np.ndarray:
    """How many turns are missing between the first and the last of each conversation."""
    of, turn = of[turns.is_valid().to_numpy(zero_copy_only=False)], turns.drop_null().to_numpy()
    gaps = np.zeros(n, np.int64)
    if len(turn):
        new = np.concatenate([[True], of[1:] != of[:-1]])
        distinct = new | np.concatenate([[True], turn[1:] != turn[:-1]])
        last = np.concatenate([new[1:], [True]])
        gaps[of[new]] = turn[last] - turn[new] + 1 - np.bincount(of[distinct], minlength=n)[of[new]]
    return gaps


class _Repair:
    """Faults, costs and edits of all conversations of a partition, from their short rows alone."""

    def __init__(self, rows: pa.Table):
        column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
        column = {k: v.chunk(0) if isinstance(v, pa.ChunkedArray) else v for k, v in column.items()}
        new = _changes(column["conv_id"])
        of, n = np.cumsum(new) - 1, int(new.sum())
        self.ids = column["conv_id"].filter(pa.array(new))
        gaps = _gaps(column["turn"], of, n)
        said = column["speaker"].is_valid()
        of = of[said.to_numpy(zero_copy_only=False)]
        speaker, fault, key = (column[x].filter(said).to_numpy().astype(np.int64) for x in ("speaker", "fault", "key"))

        order = np.lexsort((key, of))
        again = np.zeros(len(of), bool)
        again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
        blank, cut_off = fault == _BLANK, (fault == _CUT_OFF) & ~again
        again &= ~blank
        legal = np.isin(speaker[:-1] * 4 + speaker[1:], _LEGAL)
        self.kind = np.where(blank | again, 0, 1 + 2 * speaker + cut_off)
        cost, last, self.before, self.after = plan(self.kind, of, n)

        letters = [_EDITS[k][a, b][1] for k, a, b in self.edits(0, len(of))]
        ends = np.cumsum(np.bincount(of, minlength=n))
        self.ends, self.last = ends.tolist(), last.tolist()
        audit = ["".join(letters[a:b]) + INSERT * len(_ENDS[state])
                 for a, b, state in zip([0, *self.ends], self.ends, self.last, strict=False)]
        self.columns = [gaps, *[np.bincount(at, minlength=n) for at in (
            of[blank], of[again], of[cut_off], of[1:][~legal & (of[1:] == of[:-1])])], cost, audit]

    def edits(self, start: int, end: int):
        """Kind, state before and state after of the rows from ``start`` to ``end``."""
        return zip(*[x[start:end].tolist() for x in (self.kind, self.before, self.after)], strict=True)


def _digests(repair: _Repair, batches) -> list[str]:
    """The SHA-256 of each repaired conversation, whose rows stream by in order."""
    digests, row = [], 0
    digest, begun = hashlib.sha256(), False

    def say(line: str) -> None:
        nonlocal begun
        digest.update(("\n" + line if begun else line).encode())
        begun = True

    def finish(until: int | None) -> None:
        """Close all conversations that end at row ``until`` or before."""
        nonlocal digest, begun
        while len(digests) < len(repair.ends) and (until is None or repair.ends[len(digests)] <= until):
            for speaker in _ENDS[repair.last[len(digests)]]:
                say(f"{_NAMES[speaker]}:")
            digests.append(digest.hexdigest())
            digest, begun = hashlib.sha256(), False

    for batch in batches:
        edits = repair.edits(row, row + len(batch))
        for role, text, (kind, before, after) in zip(
                batch.column("role").to_pylist(), batch.column("text").to_pylist(), edits, strict=True):
            finish(row)
            _, letters, inserted, new = _EDITS[kind][before, after]
            for speaker in inserted:
                say(f"{_NAMES[speaker]}:")
            if new:
                say(f"{role if letters[-1] == KEEP else _NAMES[new]}:{text}")
            row += 1
    finish(None)
    return digests


def _short_rows(said: DataFrame) -> DataFrame:
    """``said`` with what the repair needs of each row in place of its text."""
    end = F.substring(F.rtrim("text", F.lit(_BLANKS)), -1, 1)
    fault = F.when(end == "", _BLANK).when(~end.isin(".", "!", "?"), _CUT_OFF).otherwise(0)
    initial, speaker = F.substring("role", 1, 1), F.lit(_SPEAKERS.index("?"))
    for x in "sua":
        speaker = F.when(initial == x, _SPEAKERS.index(x)).otherwise(speaker)
    return said.select(*_ORDER, speaker.alias("speaker"), fault.alias("fault"), F.lit(None).cast("string").alias("text"))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults and its cheapest repair.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Rows count in order of their turn
    (nulls first), then role, then text. A row's first fault counts: ``blank`` (nothing but white
    space), ``duplicate`` (role and text stood before) or ``truncated`` (the text ends without a full
    stop, exclamation or question mark). ``gaps`` counts missing turns and ``illegal`` neighbours
    whose roles don't follow each other.

    Keeping a row costs nothing, naming another speaker 2, deleting it 3, inserting an empty turn 2,
    and each truncated row left in 1. Blank and duplicate rows must go. ``audit`` holds the initials
    of the edits (Keep, Rerole, Delete, Insert); of equally cheap repairs the alphabetically first
    is taken. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    Null roles and texts count as empty; rows without ``conv_id`` are one conversation. Those of
    ``conversations`` without any row in ``turns`` are returned with zeros and empty results.

    Every row is sorted in twice: first all rows of a partition without their texts, some 40 bytes
    each, then again with them. So the texts stream past a finished plan, and no conversation
    is held in memory whole, however long it is.
    """
    turns.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    said = said.select("*", F.substring("text", 1, 64).alias("head"), F.xxhash64("role", "text").alias("key"))
    short = _short_rows(said)
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        short = short.union(named.select("conv_id", *[
            F.lit(None).cast(f.dataType).alias(f.name) for f in short.schema.fields[1:]]))
    whole = said.select(*_ORDER, F.lit(None).cast("int").alias("speaker"), F.lit(None).cast("int").alias("fault"), "text")
    rows = short.withColumn("late", F.lit(False)).union(whole.withColumn("late", F.lit(True)))
    rows = rows.repartition("conv_id").sortWithinPartitions("late", *_ORDER)
    kept = ["conv_id", "turn", "key", "speaker", "fault"]

    def work(batches):
        first, rest = [], iter(batches)
        later = None
        for batch in rest:
            early = len(batch) - pc.sum(batch.column("late")).as_py() if len(batch) else 0
            first.append(batch.slice(0, early).select(kept))
            if early < len(batch):
                later = batch.slice(early)
                break
        if not first:
            return
        planned = _Repair(pa.Table.from_batches(first))
        digests = _digests(planned, [] if later is None else chain([later], rest))
        for at in range(0, len(digests), 10_000):
            part = slice(at, at + 10_000)
            yield pa.RecordBatch.from_arrays(
                [planned.ids.slice(at, 10_000), *[pa.array(x[part]) for x in (*planned.columns, digests)]], names=names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [turns.schema["conv_id"].dataType.simpleString(), *["long"] * 6, "string", "string"]
    return rows.mapInArrow(work, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
