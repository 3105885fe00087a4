"""Personal data and secrets in texts: found at anchors, then expanded and checked.

One Aho-Corasick automaton runs over the UTF-8 bytes of many texts at once and stops only at
anchors: digits, at-signs, plus signs, address schemes and words such as "IBAN" or "password". At
each, a small parser expands to the left and right as far as the characters allow and checks what
it found: number ranges, digit counts, check digits. So the cost of a text follows its length and
the number of anchors, not the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.text import Run, fields, map_texts

#: Kinds that every text is searched for, and further ones that a cue announces. Ties in place follow this order.
BASE_KINDS = ("email", "ip", "card", "phone")
CUED_KINDS = ("login", "iban", "ssn", "account", "secret")
KINDS = BASE_KINDS + CUED_KINDS

CUES = {
    "iban": ["iban"],
    "ssn": ["ssn", "social security"],
    "account": ["account", "acct", "passport", "konto", "cuenta", "compte"],
    "secret": ["password", "passwd", "secret", "token", "api key", "api_key", "apikey", "access_key", "private_key"],
}
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_SCHEME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
_LOGIN = re.compile(r"[^\x00-\x20/?#@:]++:[^\x00-\x20/?#@]++@")
#: What may stand between a cue and its value.
_GAP = re.compile(r"(?:[ \t]*+(?:no|nr|num|number|code|is|id)\b\.?)?[ \t]*+[:=#]?[ \t]*+[\"']?", re.I)
_ASSIGNED = re.compile(r"[\"']?[ \t]*+[:=][ \t]*+[\"']?")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])")
_ACCOUNT = re.compile(r"(?=[A-Za-z-]{0,4}[0-9])[A-Za-z0-9-]{6,20}(?![A-Za-z0-9-])")
_SECRET = re.compile(r"(?=[^0-9\x00-\x20\"'\x7F-\xFF]*[0-9])[^\x00-\x20\"'\x7F-\xFF]{8,}")


def _back(text: str, at: int, low: int, allowed: str) -> int:
    """The start of the ``allowed`` characters that end before ``at``, not before ``low``."""
    step = 64
    while True:
        begin = max(low, at - step)
        rest = len(text[begin:at].rstrip(allowed))
        if rest or begin == low:
            return begin + rest
        step *= 4


def _in_word(character: str) -> bool:
    """Whether a byte belongs to a word; all beyond ASCII do."""
    return character.isalnum() or character >= "\x80"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(text: str, at: int) -> int | None:
    found = _IBAN.match(text, at)
    if not found:
        return None
    need, end = IBAN_LENGTHS.get(found[0][:2].upper(), 0), at
    for place, character in enumerate(found[0], at):
        need -= character != " "
        if need == 0:
            end = place + 1
            break
    plain = text[at:end].replace(" ", "")
    valid = plain and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return end if valid and not _in_word(text[end:end + 1]) else None


class Scanner:
    """Finds spans in the UTF-8 bytes of many texts; none crosses a line break."""

    def __init__(self):
        import ahocorasick

        self._anchors = ahocorasick.Automaton()
        for digit in "0123456789":
            self._anchors.add_word(digit, (self._number, 1))
        self._anchors.add_word("@", (self._email, 1))
        self._anchors.add_word("+", (self._phone, 1))
        self._anchors.add_word("://", (self._login, 3))
        for kind, cues in CUES.items():
            for cue in cues:
                self._anchors.add_word(cue, (self._cued(kind), len(cue)))
        self._anchors.make_automaton()

    def __call__(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, number of the kind, end) of every span in order, in bytes."""
        # Each byte becomes one character, so places are byte offsets and only ASCII letters have a case.
        self._text, self._found = data.decode("latin-1"), []
        self._next = dict.fromkeys(KINDS, 0)  # where the search of each kind goes on
        for last, (parse, length) in self._anchors.iter(data.lower().decode("latin-1")):
            parse(last + 1 - length, last + 1)
        return sorted(set(self._found))

    def _add(self, kind: str, start: int, end: int) -> None:
        self._found.append((start, KINDS.index(kind), end))

    def _number(self, at: int, _: int) -> None:
        text, after = self._text, self._next
        if at >= after["ip"]:
            found = _IP.match(text, at)
            after["ip"] = found.end() if found else _DIGITS.match(text, at).end()
            if found and all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in found[0].split(".")):
                self._add("ip", at, found.end())
        if at >= after["card"]:
            after["card"] = end = _CARD.match(text, at).end()
            if 12 <= end - at <= 37:
                digits = text[at:end].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    self._add("card", at, end)

    def _email(self, at: int, end: int) -> None:
        domain = _DOMAIN.match(self._text, end)
        if domain:
            start = _back(self._text, at, self._next["email"], _LOCAL)
            if start < at:
                self._add("email", start, domain.end())
                self._next["email"] = domain.end()

    def _phone(self, at: int, _: int) -> None:
        found = _PHONE.match(self._text, at)
        if found:
            number = found[0].rstrip(" ().-")
            if len(number) > 3 and 9 <= sum(map(str.isdigit, number)) <= 15:
                self._add("phone", at, at + len(number))

    def _login(self, at: int, end: int) -> None:
        found = _LOGIN.match(self._text, end)
        start = _back(self._text, at, self._next["login"], _SCHEME)
        if found and start < at:
            self._add("login", start, found.end())
            self._next["login"] = found.end()

    def _cued(self, kind: str) -> Callable[[int, int], None]:
        def parse(at: int, end: int) -> None:
            text = self._text
            if at < self._next[kind] or (at and _in_word(text[at - 1])):
                return
            gap = (_ASSIGNED if kind == "secret" else _GAP).match(text, end)
            if not gap:
                return
            start = gap.end()
            if kind == "iban":
                end = _iban(text, start)
            else:
                value = {"ssn": _SSN, "account": _ACCOUNT, "secret": _SECRET}[kind].match(text, start)
                end = value and (start + len(value[0].rstrip("\"',;.)")) if kind == "secret" else value.end())
            if end and end > start:
                self._add(kind, start, end)
                self._next[kind] = end

        return parse


@cache
def scanner() -> Scanner:
    """One scanner per worker process."""
    return Scanner()


def _spans(run: Run) -> Iterator[tuple[int, str, int, int]]:
    """Text, kind, start and end (in characters of the text) of every span."""
    found = np.array(scanner()(run.data.tobytes()), np.int64).reshape(-1, 3)
    characters = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
    of = np.searchsorted(run.offsets, found[:, 0], "right") - 1
    first = characters[run.offsets[of]]
    yield from zip(of.tolist(), found[:, 1].tolist(), (characters[found[:, 0]] - first).tolist(),
                   (characters[found[:, 2]] - first).tolist(), strict=True)


def find_private(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of all personal data and secrets, by place.

    Places count characters from 0, the end exclusive. Kinds are those of ``KINDS``; spans of
    different kinds may overlap, those of one kind don't. Null and empty texts have no spans.
    ``keep`` names the columns to return, by default all; an input column ``spans`` gives way.
    """
    kind = T.ArrayType(fields(("kind", T.StringType()), ("start", T.LongType()), ("end", T.LongType())))

    def find(part: pa.RecordBatch) -> dict:
        spans = list(_spans(Run(part.column("text"))))
        ends = np.searchsorted([s[0] for s in spans], np.arange(len(part) + 1)).astype(np.int32)
        columns = [pa.array([KINDS[s[1]] for s in spans], pa.string()),
                   *[pa.array([s[i] for s in spans], pa.int64()) for i in (2, 3)]]
        return {"spans": pa.ListArray.from_arrays(
            pa.array(ends), pa.StructArray.from_arrays(columns, names=["kind", "start", "end"]))}

    return map_texts(docs, find, fields(("spans", kind)), keep=keep)


def described(spans: Column) -> Column:
    """Spans as text, such as ``email:3:20,ip:41:50``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``<email>``.

    Of overlapping spans the first names the whole stretch. Texts without spans, null ones
    included, stay as they are.
    """

    def clean(part: pa.RecordBatch) -> dict:
        texts = part.column("text").to_pylist()
        pieces: dict[int, list[str]] = {}
        done = dict.fromkeys(range(len(texts)), 0)
        for of, kind, start, end in _spans(Run(part.column("text"))):
            if start >= done[of]:
                pieces.setdefault(of, []).extend([texts[of][done[of]:start], f"<{KINDS[kind]}>"])
            done[of] = max(done[of], end)
        for of, found in pieces.items():
            texts[of] = "".join([*found, texts[of][done[of]:]])
        return {"text": pa.array(texts, pa.string())}

    return map_texts(docs, clean, fields(("text", T.StringType()))).select(docs.columns)
