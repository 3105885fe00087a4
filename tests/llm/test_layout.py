"""Near-duplicate classes, shards, packed sequences and page text."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ingot.llm import near_duplicates, packing
from ingot.llm.html_text import extract_text, main_text
from ingot.llm.sharding import assign_shards, write_shards
from ingot.llm.text import Run
from tests.llm.samples import ODD, frame, prose, words


def _similarity(a: str, b: str) -> float:
    bags = []
    for text in (a, b):
        w = words(text)
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter())
    union = sum((bags[0] | bags[1]).values())
    return sum((bags[0] & bags[1]).values()) / union if union else 0.0


def _edited(text: str, edits: int, seed: int) -> str:
    r, own = random.Random(seed), text.split()
    for _ in range(edits):
        own[r.randrange(len(own))] = f"edit{r.randrange(10**6)}"
    return " ".join(own)


def test_signatures_estimate_weighted_similarity_without_bias():
    pairs = []
    for i in range(150):
        base, more = prose(i, 150, f"q{i}"), f" r{i} s{i} t{i} u{i} v{i}"
        pairs.append((base + more * random.Random(i).choice([1, 4, 30]), _edited(base, i % 9, i) + more * (1 + i % 12)))
    a, b = (near_duplicates.signatures(Run(pa.array(x))) for x in zip(*pairs, strict=True))
    exact = np.array([_similarity(*p) for p in pairs])
    both = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pairs, strict=True)], names=["text", "other"])
    assert near_duplicates.overlap(both) == pytest.approx(exact)
    error = (a == b).mean(axis=1) - exact
    assert abs(error.mean()) < 4 * error.std() / np.sqrt(len(pairs))
    assert error.std() < 0.06


def test_classes_match_all_pairs(spark):
    texts = []
    for i in range(25):
        base = prose(i, 120)
        texts += [base, _edited(base, 2, i), _edited(base, 12, i + 99), base]
    hub = prose(1000, 150)
    texts += [_edited(hub, 1, i) for i in range(40)] + [hub] * 30 + ODD + ["", "one", "ONE"]
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a is not None and label[i] != label[j] and (a == texts[j] or texts[j] and _similarity(a, texts[j]) >= 0.8):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    docs = frame(spark, texts, node="1", digest="2", bands="3")
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    assert found == dict(enumerate(label))
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(label))
    assert near_duplicates.find_classes(docs.where("false")).count() == 0


def test_near_copies_within_a_large_group_of_looser_texts(spark):
    template, texts = prose(1, 204), []
    for i in range(1500):  # any two share the template, which is 0.79 of their shingles; two in a row share more
        texts.append(f"{template} {prose(10_000 + i // 2, 7, 'p')} {prose(20_000 + i, 20, 'q')}")
    assert _similarity(texts[0], texts[1]) > 0.8 > _similarity(texts[1], texts[2]) > 0.78
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(frame(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_compared_pairs_grow_with_the_groups(spark, monkeypatch):
    template, copied, compared = prose(1, 204), prose(2, 150), []
    verified = near_duplicates._verified

    def count(docs, pairs):
        compared[-1] += pairs.count()
        return verified(docs, pairs)

    monkeypatch.setattr(near_duplicates, "_verified", count)
    for n in (200, 400):
        compared.append(0)
        texts = [f"{template} {prose(10_000 + i, 27, 'p')}" for i in range(n)] + [_edited(copied, 5, i) for i in range(n)]
        near_duplicates.find_classes(frame(spark, texts)).count()
    assert compared[1] <= 2.2 * compared[0]


def test_differing_copies_of_one_text_are_not_all_paired(spark):
    copied, n = prose(3, 150), 200
    texts = [_edited(copied, 3, i) for i in range(n)]
    similar = {(i, j) for i in range(n) for j in range(i + 1, n) if _similarity(texts[i], texts[j]) >= 0.8}
    docs = frame(spark, texts)
    together = docs.selectExpr("doc_id AS node", "1L AS band")
    pairs = near_duplicates._rest(docs, together, docs.selectExpr("doc_id AS node", "doc_id AS label"))
    found = [tuple(sorted((r.text.node, r.hub.node))) for r in pairs.collect()]
    assert similar and similar <= set(found)
    assert len(found) < 30 * len(similar)


def test_texts_left_over_by_a_large_class_do_not_meet_all_of_it(spark, monkeypatch):
    copied, n, made = prose(3, 150), 400, []
    rest = near_duplicates._rest

    def count(*args, **options):
        pairs = rest(*args, **options).localCheckpoint()
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_rest", count)
    classes = near_duplicates.find_classes(frame(spark, [_edited(copied, 2, i) for i in range(n)]))
    assert classes.select("class_id").distinct().count() == 1
    assert sum(made) < 20 * n


def test_shards_are_contiguous_and_balanced(spark, tmp_path):
    texts = [prose(i, 5 + i % 70) for i in range(300)] + ["copy of a text"] * 100 + [x for x in ODD if len(x or "") < 6000]
    rows = assign_shards(frame(spark, texts, size="1", shard="'x'"), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    target, largest = sum(size.values()) / 7, max(r.size for r in rows)
    assert all(abs(s - target) <= largest for s in size.values())
    assert assign_shards(frame(spark, texts).where("false"), 7).count() == 0
    write_shards(frame(spark, texts), 7, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 7


def test_packing_keeps_every_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [prose(i, 30 + 17 * i) for i in range(60)] + ODD + [
        "two  spaces", "three   spaces \n here \u00a0 x", " lead", "tail ", "<|endoftext|> it's we'll", "a \n b\n c\t d",
        "one<|endoftext|>two <|endoftext|>", " " * 1_000_000 + "end", "\n" * 300_000, "é\u2003" * 20_000, "x" * 300_000]
    docs = frame(spark, texts, length="1", row="2")
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, os.path.join(folder, "byte_bpe_50k.json")).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for start, length, crc, total in sorted(pieces[i]):
            assert (start, total, crc) == (at, len(ids), zlib.crc32(np.array(ids[at:at + length], "<u4").tobytes()))
            at += length
        assert at == len(ids)
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at <= 1024
    used = sum(n for w in windows.values() for _, n in w)
    assert len(windows) <= used / 1024 * 1.05 + 1


def test_fill_comes_closest_to_the_gap():
    r = random.Random(4)
    for _ in range(200):
        lengths = {r.randint(1, 40): r.randint(1, 3) for _ in range(r.randint(0, 5))}
        gap = r.randint(0, 80)
        sums = {0}
        for length, n in lengths.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = packing.fill(lengths, gap)
        assert all(0 < n <= lengths[x] for x, n in used.items())
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= gap)


def test_main_text_leaves_out_everything_else(spark):
    first, second = prose(1, 60).replace("\n", " "), "Short one."
    article = f"<h1>Title &amp; more</h1><p>{first}</p><p>{second}<br>next\n line</p><p><b>Bold<p>{first}</p>"
    want = "\n\n".join(["Title & more", " ".join(first.split()), "Short one. next line", "Bold", " ".join(first.split())])
    around = ("<html><head><title>t</title><style>p{}</style><script>var a='<p>';</script></head><body><nav><ul><li><a>Home</a>"
              "<li><a>News</a></ul></nav><div class='cookie-notice'>We use cookies</div><aside>Side</aside>{}"
              "<section id='comments'><p>Nice text, I read it twice and liked it.</p></section><form>Mail <input></form>"
              "<footer>&copy; Us</footer></body></html>")
    for kind in ("article", "main", "div id=content"):
        assert main_text(around.replace("{}", f"<{kind}>{article}</{kind.split()[0]}>")) == want
    odd = [None, "", "plain words only", "<p>", "<![CDATA[x]]><p>kept text</p>", "<p>a<p>b", "<div" * 3000, "</p></div>x"]
    pages = spark.createDataFrame(list(enumerate(odd)), "page_id long, html string").selectExpr("*", "7 as text", "8 as n_chars")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 4)] == ["", "", "plain words only", "", "kept text"] and len(found) == len(odd)
    assert extract_text(pages.where("false")).count() == 0


def test_main_text_keeps_a_lead_beside_the_main_element():
    lead, rest = (" ".join(prose(i, n).split()) for i, n in ((1, 40), (2, 600)))
    body = "".join(f"<p>{rest}</p>" for _ in range(3))
    page = f"<body><div id=page><div><p>{lead}</p></div><div>{body}</div></div></body>"
    assert main_text(page) == "\n\n".join([lead, rest, rest, rest])


@pytest.mark.parametrize("name", ["no-sidebar", "content has-sidebar", "elementor-widget-text widget"])
def test_main_text_keeps_articles_in_wrappers_named_like_other_parts(name):
    text = " ".join(prose(3, 80).split())
    for kind in ("article", "div"):
        page = (f"<body><div class='{name}'><{kind}><p>{text}</p></{kind}><div class=sidebar>More to read</div></div>"
                "<div class=cookies>We use cookies</div></body>")
        assert main_text(page) == text


def test_main_text_leaves_out_long_comments_and_teasers():
    text, more = (" ".join(prose(i, n).split()) for i, n in ((3, 80), (4, 300)))
    assert main_text(f"<main><article><p>{text}</p></article><div id=comments><p>{more}</p></div></main>") == text
    assert main_text(f"<div><p>{more}</p></div><div class=related><article><p>{text}</p></article></div>") == more


def test_main_text_keeps_all_parts_of_an_article():
    text = [" ".join(prose(i, 40).split()) for i in range(5)]
    page = (f"<header>Site name</header><article><header><h1>{text[0]}</h1><nav><a>Back</a></nav></header><p>{text[1]}</p>"
            f"<section class='related work'><p>{text[2]}</p></section><blockquote class=share>{text[3]}</blockquote>"
            "<div class=share><a>Mail</a> <a>Print</a> <a>Post</a></div><div class=ad>Buy this and that and more of it now</div>"
            f"<p>{text[4]}</p></article>")
    assert main_text(page) == "\n\n".join(text)


def test_ratios_leave_out_links_between_paragraphs(monkeypatch):
    text = [" ".join(prose(i, 60).split()) for i in range(8)]
    links = "<ul>" + "".join(f"<li><a href=/{i}><span>Page {i}</span></a></li>" for i in range(12)) + "</ul>"
    page = f"<body><div>{''.join(f'<p>{x}</p>' for x in text[:4])}{links}{''.join(f'<p>{x}</p>' for x in text[4:])}</div></body>"
    found = main_text(page).split("\n\n")
    assert [x for x in found if not x.startswith("Page")] == text
    assert len(found) <= len(text) + 4  # a link beside a paragraph may stay


def test_time_grows_with_the_page_however_deep_it_nests():
    import time

    text = " ".join(prose(1, 60).split())
    for start in ("<div>", "<div class=sidebar>", "<article><div class=related>", "<section></p>"):
        begun = time.perf_counter()
        main_text(start * 50_000 + f"<p>{text}</p>")
        assert time.perf_counter() - begun < 10
