"""Vectorised word scanning and hashing over Arrow batches of texts.

A batch of texts is one run of UTF-8 bytes, so words, lines and shingles are found and hashed
for thousands of documents with a few numpy passes and no loop over rows. Batches are cut into
runs of a quarter of a megabyte, which bounds the memory of a task whatever the texts' lengths are; a
single longer text makes a run of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RUN_BYTES = 1 << 18
#: Most bytes that Spark hands to a Python worker at once. Its default of 64 MB costs several copies a task.
BATCH_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low:high + 1] = True
    return found


#: Bytes of words: digits, letters and everything beyond ASCII.
LETTERS = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes of words cut at white space only.
PRINTED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Run:
    """A run of texts as bytes, each followed by a newline. Null texts count as empty."""

    def __init__(self, texts: pa.Array):
        kind = pa.large_string()
        joined = pc.binary_join_element_wise(
            texts.cast(kind).fill_null(""), pa.scalar("\n", kind), pa.scalar("", kind))
        if len(joined):
            offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
            self.data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            self.offsets = offsets - offsets[0]
        else:
            self.data, self.offsets = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self._prefix: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        return _LOWER[self.data]

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def words(self, of: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words, in bytes; no word spans two texts."""
        inside = of[self.data]
        turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            turns = np.concatenate([[0], turns])
        return turns[0::2], turns[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all lines, cut at newlines."""
        ends = np.flatnonzero(self.data == 10)
        return np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes, equal for equal bytes anywhere."""
        power, inverse = _powers_to(len(self.data) + 1)
        if lower not in self._prefix:
            prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.lowered() if lower else self.data] * power[:-1], out=prefix[1:])
            self._prefix[lower] = prefix
        prefix = self._prefix[lower]
        return mix((prefix[ends] - prefix[starts]) * inverse[starts])

    def grams(self, size: int, buckets: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The hash bucket of each run of ``size`` bytes within a text, and their number by text."""
        data = (self.lowered() if lower else self.data).astype(np.uint64)
        n = max(0, len(data) - size + 1)
        code = np.zeros(n, np.uint64)
        for i in range(size):
            code = (code << np.uint64(8)) | data[i:i + n]
        inside = np.ones(n, bool)
        for i in range(1, size + 1):  # these reach the closing newline or the next text
            at = self.offsets[1:] - i
            inside[at[(at >= 0) & (at < n)]] = False
        return (mix(code[inside]) % np.uint64(buckets)).astype(np.int64), self.per_text(np.flatnonzero(inside))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of ``counts`` values."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def windows(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of each text, and their first word.

    ``words`` holds the word hashes of all texts in order, ``counts`` the words of each. A text
    with fewer words, but not none, is one window of its own.
    """
    ends = np.repeat(np.cumsum(counts), counts)
    place = np.arange(len(words))
    first = np.flatnonzero(ends - place >= size)
    total = np.zeros(len(first), np.uint64)
    for i in range(size):
        total = total * _ODD + words[first + i]
    begins = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        rest = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            there = counts[short] > i
            rest[there] = rest[there] * _ODD + words[begins[short][there] + i]
        first = np.concatenate([first, begins[short]])
        total = np.concatenate([total, rest])
        order = np.argsort(first, kind="stable")
        first, total = first[order], total[order]
    return mix(total), first


def runs(batch: pa.RecordBatch, column: str = "text", most: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``most`` bytes of text, or of one longer text."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def fields(*named: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in named])


def map_texts(docs: DataFrame, add: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
              added: T.StructType, text: str = "text", keep: list[str] | None = None,
              also: list[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from runs of whole texts; no shuffle.

    ``add`` gets a slice of rows and returns the arrays of the ``added`` columns. ``keep`` names
    the input columns to return (by default all) and ``also`` more columns that ``add`` reads. An
    input column that has the name of an added one gives way to it. Sets the session's Arrow batches
    to ``BATCH_BYTES``.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    new = {f.name for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    read = docs.select(*kept, *[c for c in [text, *(also or [])] if c not in kept])
    schema = T.StructType([f for f in read.schema if f.name in kept] + list(added))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, text):
                columns = add(part)
                arrays = [part.column(c) for c in kept]
                for f in added:
                    x = columns[f.name]
                    arrays.append(x if isinstance(x, pa.Array) else pa.array(x))
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *[f.name for f in added]])
        pa.default_memory_pool().release_unused()  # Spark keeps workers for later stages

    return read.mapInArrow(work, schema)
