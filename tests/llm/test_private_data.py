"""Personal data against plain regular expressions. All names, numbers and secrets are made up for the tests."""

from __future__ import annotations

import random
import re

from ingot.llm.private_data import described, find_private, luhn, redact
from tests.llm.samples import ODD, frame

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def _by_pattern(text):
    return sorted((m.start(), list(PATTERNS).index(kind), m.end()) for kind, pattern in PATTERNS.items()
                  for m in re.finditer(pattern, text or "") if _valid(kind, m[0]))


def test_plain_kinds_equal_their_patterns(spark):
    r = random.Random(5)
    parts = ["a.b", "@", "x-y.org", ".", "é", "+", "4111 1111 1111 1111", "10.0.0.1", "0255", "-", " ", "\n", "7", "12", "(", ")",
             "%", "_", "+49 (30) 901820", "3000000000000", "5555-5555-5555-4444", ".com", "😀", "1.2.3", "mail.to", "=", "000"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 40))) for _ in range(3000)] + ODD + ["1" * 40_000, "a@" * 20_000]
    found = find_private(frame(spark, texts).selectExpr("*", "1 as spans"), keep=["doc_id"])
    rows = {row.doc_id: row.spans for row in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        got = [(s.start, list(PATTERNS).index(s.kind), s.end) for s in rows[i] if s.kind in PATTERNS]
        assert got == _by_pattern(text), text


def test_cued_kinds(spark):
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00 ABCD": ["iban:6:33"],
        "IBAN: DE89 3704 0044 0532 0130 01": [],
        "é SSN 123-45-6789.": ["ssn:6:17"],
        "ssn 000-45-6789": [],
        'token = "24be64439e3e49cf46b2d7"': ["secret:9:31"],
        "my tokens: therefore2": [],
        "password: hunter2hunter2, then": ["secret:10:24"],
        "https://me:pass@example.org/x": ["login:0:16"],
        "Account no. 12-345678": ["account:12:21"],
        "an account of the year": [],
    }
    rows = find_private(frame(spark, list(cases))).withColumn("found", described("spans")).orderBy("doc_id").collect()
    for row, want in zip(rows, cases.values(), strict=True):
        assert [x for x in row.found.split(",") if x and x.split(":")[0] not in PATTERNS] == want, row.text


def test_redacted_texts(spark):
    texts = ["Write to ann@example.org or +49 (30) 901820!", None, "", "nothing here", "é https://a:b@c.de 10.0.0.1"]
    clean = [r.text for r in redact(frame(spark, texts)).orderBy("doc_id").collect()]
    assert clean == ["Write to <email> or <phone>!", None, "", "nothing here", "é <login> <ip>"]
    assert redact(frame(spark, texts).where("false")).count() == 0
