"""Judging URLs with many wildcard rules at once.

All rules are packed into one wide bit mask, a bit for each of their characters. Reading a URL
character by character, a shift and an and move every rule forward at the same time (Shift-And);
bits before a wildcard may also stay where they are. A batch of URLs is read side by side, one
numpy step per character position.

In a rule, ``*`` stands for any characters but ``/`` and ``**`` for any characters. Rules are held
against the host in lower case followed by the path, from start to end.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.text import fields, map_texts

ALLOW, BLOCK = "allow", "block"
#: Host names of gambling, pharmacy spam, advertising, adult and link-farm sites.
UNWANTED = tuple(f"*{word}**" for word in (
    "casino", "free-bets", "betting", "poker", "jackpot", "cheap-pills", "viagra", "ads-track", "adserver",
    "doubleclick", "porn", "xxx", "spam-farm", "link-farm")) + ("adult-**", "*.adult-**")


class SiteRule(NamedTuple):
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"


class Matcher:
    """Bit masks of a list of wildcard rules."""

    def __init__(self, globs: Sequence[str]):
        size = sum(len(g.encode().replace(b"*", b"")) for g in globs)
        self.words = max(1, -(-size // 64))
        shape = (self.words,)
        self.chars = np.zeros((256, *shape), np.uint64)
        self.stay, self.stay_in_part = np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
        self.begin, self.begin_any, self.begin_in_part = (np.zeros(shape, np.uint64) for _ in range(3))
        self.first = np.zeros(shape, np.uint64)
        self.ends: list[int] = []
        at = 0
        for glob in globs:
            literal = glob.encode()
            start, i = at, 0
            while i < len(literal):
                if literal[i:i + 1] == b"*":
                    every = literal[i:i + 2] == b"**"
                    if at == start:
                        self._set(self.begin_any if every else self.begin_in_part, at)
                    else:
                        self._set(self.stay if every else self.stay_in_part, at - 1)
                    i += 1 + every
                    continue
                self._set(self.chars[literal[i]], at)
                at, i = at + 1, i + 1
            if at == start:
                raise ValueError(f"a rule needs a character besides wildcards: {glob!r}")
            self._set(self.begin, start)
            self._set(self.first, start)
            self.ends.append(at - 1)

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, texts: pa.Array) -> np.ndarray:
        """Whether each text (a row) fits each rule (a column)."""
        raw = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
        sizes = np.array([len(x) for x in raw], np.int64)
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(raw), np.uint8)
        offsets = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        state = np.zeros((len(raw), self.words), np.uint64)
        in_part = np.ones(len(raw), bool)  # no slash read yet
        for i in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -i, "left"))  # texts with a character here
            char = data[offsets[:n] + i]
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= ~self.first
            moved |= self.begin if i == 0 else self.begin_any
            moved |= np.where(in_part[:n, None], self.begin_in_part, np.uint64(0))
            slash = char == 0x2F
            kept = now & self.stay | np.where(slash[:, None], np.uint64(0), now & self.stay_in_part)
            state[:n] = moved & self.chars[char] | kept
            in_part[:n] &= ~slash
        result = np.empty((len(raw), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            result[order, k] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) > 0
        return result


def split_url(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (in lower case) and ``path``; both empty without a ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END")
    return pages.withColumns({"host": F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), upper, lower),
                              "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    Of the site rules that fit, the longest decides and is named. If none fits, ``rule`` is null
    and the URL is blocked if it fits an ``unwanted`` wildcard rule, else allowed. Null URLs and
    those without a host fit nothing and are allowed.
    """
    ranked = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    matcher = Matcher([g for r in ranked for g in r.globs] + list(unwanted))

    def judge(part: pa.RecordBatch) -> dict:
        fits = matcher.match(part.column("address"))
        sites = fits[:, :2 * len(ranked)].reshape(len(part), len(ranked), 2).any(axis=2)
        ruled = sites.any(axis=1)
        best = sites.argmax(axis=1) if ranked else np.zeros(len(part), int)
        spam = fits[:, 2 * len(ranked):].any(axis=1)
        return {"rule": pa.array([ranked[b].host + ranked[b].path if r else None for b, r in zip(best, ruled, strict=True)],
                                 pa.string()),
                "verdict": pa.array([ranked[b].verdict if r else BLOCK if s else ALLOW
                                     for b, r, s in zip(best, ruled, spam, strict=True)], pa.string())}

    kept = [c for c in pages.columns if c not in ("host", "path", "address")] + ["host", "path"]
    return map_texts(split_url(pages).withColumn("address", F.concat("host", "path")), judge, fields(
        ("rule", T.StringType()), ("verdict", T.StringType())), text="address", keep=kept)
