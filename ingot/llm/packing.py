"""Packing tokenised documents into fixed windows with minimum bin slack.

Documents are cut into full windows and a rest. Only the number of rests of each length matters
for packing, and there are fewer lengths than tokens in a window, so the driver plans with that
small table however many documents there are: it takes the longest rest left, finds with a bitset
of reachable sums the multiset of other lengths that fills the window closest, and uses that
pattern for as many windows as the counts allow. Rests are then numbered by length, and each
finds its window from its number alone.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ingot.llm.positions import number_rows
from ingot.llm.text import runs

WINDOW = 1024
END = 0
#: How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White-space characters in a row that are left to the slower encoder.
LONG_BLANK = 10_000

_PIECES = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long"
_BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes, with their ids, which are also the order of merges.

    Such files write every byte as one visible character: itself if it has one, else the next
    free character from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items()}


class Encoder:
    """Token ids as little-endian 32-bit bytes.

    tiktoken gives the ids of ``tokenizers`` in a third of the time, but knows no added tokens and runs
    out of stack on very long white space. Texts with either go to ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(vocabulary, encoding="utf-8") as file:
            spec = json.load(file)
        added = {token["content"] for token in spec["added_tokens"]}
        ranks = _token_bytes({token: number for token, number in spec["model"]["vocab"].items() if token not in added})
        self._fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._vocabulary = vocabulary
        self._added = sorted(added)

    @cached_property
    def _whole(self):
        """The tokenizer of the file itself, loaded by workers that meet a text for it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._vocabulary)

    def _needs_whole(self, text: str) -> bool:
        # White space that long covers one of every LONG_BLANK characters.
        if any(c.isspace() for c in text[LONG_BLANK - 1::LONG_BLANK]) and _BLANK.search(text):
            return True
        return any(token in text for token in self._added)

    def __call__(self, text: str) -> bytes:
        if self._needs_whole(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """The pieces of each document: full windows, then the rest, which holds the end token."""
    end = np.array([END], "<u4").tobytes()

    def work(batches):
        encode = encoder(vocabulary)
        for batch in batches:
            for part in runs(batch):
                of, rows = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = encode(text or "") + end
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        piece = ids[4 * start:4 * (start + window)]
                        of.append(i)
                        rows.append((start, len(piece) // 4, zlib.crc32(piece), n))
                columns = np.array(rows, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of, pa.int64())), *[pa.array(c) for c in columns]],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    read = docs.select("doc_id", "text")
    return read.mapInArrow(work, _PIECES.format(read.schema["doc_id"].dataType.simpleString()))


def fill(lengths: dict[int, int], gap: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``gap`` from below.

    ``lengths`` maps a length to the number there is. Bit s of a bitset says that the sum s can be
    reached; counts are taken in powers of two. The sets of each step are kept to trace the way back.
    """
    limit = (1 << (gap + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in lengths if x <= gap), reverse=True):
        left, take = min(lengths[length], gap // length), 1
        while left and not reached >> gap & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & limit
            left, take = left - take, take * 2
        if reached >> gap & 1:
            break
    at, used = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            used[length] = used.get(length, 0) + take
    return used


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """Rows (first piece, pieces per window, first window, offset, length) that place all pieces.

    Pieces are numbered by ascending length; each row holds from its first piece to the next row's.
    """
    first = dict(zip(sorted(counts), np.cumsum([0, *[counts[x] for x in sorted(counts)]]).tolist(), strict=False))
    left, rows, windows = dict(counts), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        used = fill({k: v for k, v in rest.items() if v}, window - longest)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in used.items()), 0
        for length, n in used.items():
            rows.append((first[length], n, windows, offset, length))
            first[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        windows += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file that all executors can read. A
    document's tokens are followed by one end token, so null and empty texts are one token long.
    Pieces are never dropped; sequences are filled from offset 0 without gaps.
    """
    pieces, _ = number_rows(cut_documents(docs, vocabulary, window), ["length", "doc_id", "start"])
    plan = plan_windows({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, window)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches):
        for batch in batches:
            row = batch.column("row").to_numpy()
            first, n, sequence, offset, length = plan[np.searchsorted(plan[:, 0], row, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(sequence + (row - first) // n),
                 pa.array(offset + (row - first) % n * length)], names=[*names, "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(place, _PIECES.format(kind) + ", sequence_id long, offset long")
