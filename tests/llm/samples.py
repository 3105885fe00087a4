"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re
import string

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(_LOWER))


def prose(seed: int, n: int, stem: str = "") -> str:
    """``n`` made-up words with a full stop and a new line now and then."""
    r = random.Random(seed)
    made = (stem + "".join(r.choice("aeiou") + r.choice("bcdfglmnprst") for _ in range(r.randint(1, 4)))
            for _ in range(n))
    return " ".join(w + r.choice(["", "", "", "", ".", ",", ".\n"]) for w in made)


ODD = [None, "", " \n\t ", "!!! ***", "é", "one", "Ünï cödé wörds naïve " * 3, "same words again " * 400,
       prose(99, 60_000), "tail\n", "\n\nlead", "a b c d e f g", "x" * 5000, "line one here\nline one here\n\nline one here"]


def frame(spark, texts, first: int = 0, **columns):
    """Documents with the given texts; each further column holds one value in every row."""
    docs = spark.createDataFrame([(first + i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    for name, value in columns.items():
        docs = docs.selectExpr("*", f"{value} as `{name}`")
    return docs
