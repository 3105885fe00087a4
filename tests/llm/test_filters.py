"""Quality rules, decontamination, licenses and URL rules against plain Python versions."""

from __future__ import annotations

import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from ingot.llm import decontamination, license_scan, quality_rules
from ingot.llm.decontamination import find_contamination
from ingot.llm.url_filter import Matcher, SiteRule, judge_urls
from tests.llm.samples import ODD, frame, prose, words


def _measures(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    again = [False] * len(found)
    for i in range(len(found) - 7):
        if grams[tuple(found[i:i + 8])] > 1:
            again[i:i + 8] = [True] * 8
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), sum(again))


def test_quality_rules_measure_and_keep(spark):
    good = [prose(i, 80) for i in range(30)]
    loud = [prose(i, 80).upper().replace(" ", "!! ") for i in range(100, 106)]
    docs = frame(spark, good + loud + ODD, kept="'input'")
    trusted = docs.where("doc_id < 30").select("doc_id")
    rows = {r.doc_id: r for r in quality_rules.apply_rules(docs, trusted).collect()}
    assert len(rows) == len(good + loud + ODD)
    for i, text in enumerate(good + loud + ODD):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(rows[i].kept for i in range(30))
    assert not any(rows[i].kept for i in range(30, 36))


def test_quality_rules_without_trusted_or_documents(spark):
    docs = frame(spark, [prose(1, 50), "short"])
    nobody = docs.where("false").select("doc_id")
    assert [(r.kept, r.score) for r in quality_rules.apply_rules(docs, nobody).orderBy("doc_id").collect()] == [
        (True, None), (False, None)]
    assert quality_rules.apply_rules(docs.where("false"), nobody).count() == 0


def _contamination(text, items):
    found, hit, ids = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        n = min(10, len(own))
        spans = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(found) - n + 1):
            if tuple(found[i:i + n]) in spans:
                hit.update(range(i, i + n))
                ids.add(str(item))
    return len(found), len(hit), sorted(ids)


def test_contamination_finds_every_shared_window(spark):
    passages = [prose(500 + i, 12 + 3 * i) for i in range(8)] + ["Two words", "a b c d e f g", None, "", "...", prose(500, 12)]
    items = list(enumerate(passages))
    texts = [prose(i, 40) for i in range(6)]
    for i, passage in enumerate(passages[:8]):
        own = passage.split()
        texts.append(f"{prose(i, 15)} {' '.join(own[:10])} {prose(i + 50, 15)}")  # just long enough
        texts.append(f"{prose(i, 15)} {' '.join(own[:9])} {prose(i + 50, 15)}")  # one word too short
        texts.append(f"{passage.upper()} {prose(i, 5)} {passage}")
    texts += ["and two WORDS, twice: two words", *ODD]
    docs = frame(spark, texts, marks="1", evidence="2", n_hit="'x'").drop("lang")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, benchmark).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == _contamination(texts[r.doc_id], items), texts[r.doc_id]
        assert r.contaminated == (r.n_hit > 0)
    none = find_contamination(docs, benchmark.where("false"))
    assert none.where("contaminated").count() == 0 and none.count() == len(texts)
    assert find_contamination(docs.where("false"), benchmark).count() == 0


def test_items_with_a_common_opening_cost_one_row_per_window(spark, monkeypatch):
    opening, joined = " ".join(words(prose(7777, 15))), []
    benchmark = spark.createDataFrame([(i, f"{opening} {prose(1000 + i, 12)}") for i in range(2000)], "item_id long, text string")
    docs = frame(spark, [f"{prose(i, 20)} {opening} zzz {prose(i + 50, 20)}" for i in range(40)] + [prose(99, 50)])
    cut = decontamination.cut
    monkeypatch.setattr(decontamination, "cut", lambda df: joined.append(cut(df)) or joined[-1])
    found = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, len(r["items"])) for r in found] == [(15, 2000)] * 40 + [(0, 0)]
    evidence, = (df for df in joined if "evidence" in df.columns)
    assert evidence.selectExpr("max(size(evidence))", "count(*)").first() == (6, 40)


def test_license_blocks_match_brute_force(spark):
    templates = license_scan.TEMPLATES
    lines = [prose(i, 9) for i in range(5)]
    texts = []
    for i, template in enumerate(templates):
        own = template.text.split()
        texts.append("\n".join([lines[i % 5], template.text, lines[0]]))
        texts.append(" ".join(own[1:]))
        texts.append(" ".join(own[:len(own) // 2]))
    texts += ["see the MIT  License; mit-license", "cc\nby", *ODD]
    for r in license_scan.scan_licenses(frame(spark, texts)).collect():
        text, found, labels, best = r.text or "", words(r.text), set(), 0.0
        places = []
        for label, phrase in license_scan.PHRASES:
            own = words(phrase)
            at = [i for i in range(len(found) - len(own) + 1) if found[i:i + len(own)] == own]
            places += at
            labels |= {label} if at else set()
        assert r.phrase_labels == sorted(labels)
        assert (r.n_words, r.n_phrases, r.first_word, r.last_word) == (
            len(found), len(places), min(places, default=None), max(places, default=None))
        for line in text.split("\n"):  # each holds one notice at most, which gets the label of the closest template
            held = []
            for label, template in templates:
                own = set(words(template))
                shared = len(own & set(words(line)))
                if shared / len(own) >= license_scan.CONTAINMENT:
                    held.append((shared / len(own), shared, label))
            if held:
                labels.add(max(held)[2])
                best = max(best, max(held)[0])
        assert r.labels == sorted(labels)
        assert r.score == pytest.approx(1.0 if places else best)


def test_each_notice_gets_one_label(spark):
    cc = "This work is licensed under a Creative Commons {} 4.0 International License."
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
           "Public License as published by the Free Software Foundation, either version 3 or later.")
    cases = {cc.format("Attribution"): "cc-by", cc.format("Attribution-NonCommercial"): "cc-by-nc",
             cc.format("Attribution-ShareAlike"): "cc-by-sa", cc.format("Attribution-NoDerivatives"): "cc-by-nd",
             cc.format("Attribution-NonCommercial-ShareAlike"): "cc-by-nc-sa",
             gnu.format("Affero General"): "agpl", gnu.format("Lesser General"): "lgpl", gnu.format("General"): "gpl"}
    texts = [text for text in cases] + [textwrap.fill(text, 40) for text in cases] + [" ".join([text] * 3) for text in cases]
    found = license_scan.scan_licenses(frame(spark, texts), phrases=()).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [[label] for label in cases.values()] * 3
    both = f"{cc.format('Attribution')} {cc.format('Attribution-NonCommercial')}"
    assert license_scan.scan_licenses(frame(spark, [both]), phrases=()).first().labels == ["cc-by", "cc-by-nc"]
    table = spark.createDataFrame([("own", "You may read this but never sell it"), (None, "x")], "label string, text string")
    own = license_scan.scan_licenses(frame(spark, ["So you may read this, but never sell it."]), license_scan.read_notices(table))
    assert own.first().labels == ["own"]


def test_wrapped_license_notices_are_found(spark):
    notices = [t for t in license_scan.TEMPLATES if len(t.text) > 100]
    texts = [prose(i, 30) + "\n" + textwrap.fill(t.text, 50, initial_indent="# ", subsequent_indent="# ") + "\n" + prose(i + 50, 30)
             for i, t in enumerate(notices)]
    texts += [x[:len(x) // 2] + "\n" + prose(9, 60) for x in (t.text for t in notices[:3])]
    found = license_scan.scan_licenses(frame(spark, texts), phrases=()).orderBy("doc_id").collect()
    for r, t in zip(found, notices, strict=False):
        assert t.label in r.labels and r.score == 1
    assert [(r.labels, r.score) for r in found[len(notices):]] == [([], 0)] * 3


def test_wildcards_match_regular_expressions():
    globs = ["*.ads.com/**", "shop**/cart*", "**tracker**", "a*b*c", "exact.org/", "**/x/*", "**" + "long" * 40 + "**"]
    texts = ["a.ads.com/", "ads.com/x", "x/y.ads.com/", "shop.com/a/cart", "shop.com/a/cart/1", "my-tracker.net", "abc",
             "a/bc", "axxbxxc", "exact.org/", "exact.org/a", "q/x/y", "q/x/y/z", "", None, "z" + "long" * 41, "é/x/é"]
    found = Matcher(globs).match(pa.array(texts))
    for row, text in zip(found, texts, strict=True):
        for fits, glob in zip(row, globs, strict=True):
            pattern = ".*".join("[^/]*".join(map(re.escape, part.split("*"))) for part in glob.split("**"))
            assert fits == bool(re.fullmatch(pattern, text or "", re.S)), (text, glob)


def test_the_longest_site_rule_decides(spark):
    rules = [SiteRule("allow", "org", "/"), SiteRule("block", "example.org", "/en/1")]
    urls = ["https://A.Example.org/en/17?q#f", "http://example.org/es", "http://org/x", "http://borg/x", "http://example.org",
            "http://x.com/a.org/", "http://free-casino.net/", "http://safe.net/casino", None, "no scheme", "http://", "x://y.org:80/",
            "http://m.adult-x.net/", "http://young-adult-books.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as verdict")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("a.example.org", "/en/17", "example.org/en/1", "block"), ("example.org", "/es", "org/", "allow"),
        ("org", "/x", "org/", "allow"), ("borg", "/x", None, "allow"), ("example.org", "", None, "allow"),
        ("x.com", "/a.org/", None, "allow"), ("free-casino.net", "/", None, "block"), ("safe.net", "/casino", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("y.org:80", "/", None, "allow"),
        ("m.adult-x.net", "/", None, "block"), ("young-adult-books.net", "/", None, "allow")]
    assert judge_urls(pages.where("false"), rules).count() == 0
