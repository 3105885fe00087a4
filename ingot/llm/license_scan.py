"""Finding license notices by an exact containment join of text blocks with templates.

A block is a line of a document, or a stretch of words about as long as the template that may run
across line ends, as notices are often wrapped. Blocks and templates are sets of words. A block matches if it
holds at least ``CONTAINMENT`` of a template's words. The template words are ordered by how often
the corpus uses them, rarest first, which makes three exact filters strong:

* prefix: a matching block holds one of the template's few rarest words;
* length: it has at least as many distinct words as must be shared;
* position: if its first shared word stands too late in the order, too few words remain.

Only lines that pass are compared word by word, so no match is missed. Stretches are first counted
with repeated words, which is never less than without.

License families differ in a word or two, so one notice often matches several templates. A template only
counts if the words that tell it from its near relatives stand there too, and of matches at the same place the
closest one gives the label. Set phrases such as "mit
license" are found besides, wherever their words stand together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.text import Run, fields, map_texts, runs, windows


class Notice(NamedTuple):
    label: str
    text: str


#: Words that name a license wherever they stand together.
PHRASES = (Notice("gpl", "gnu general public license"), Notice("apache", "apache license"),
           Notice("cc-by", "cc by"), Notice("mit", "mit license"))
#: Licenses of one family, whose notices differ only in these names.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License",
       "agpl": "GNU Affero General Public License", "gfdl": "GNU Free Documentation License"}
#: Sentences that license texts and file headers carry.
TEMPLATES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted"),
    Notice("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                     "with the License"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Notice("epl", "This program and the accompanying materials are made available under the terms of the Eclipse "
                  "Public License 2.0"),
    Notice("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                  "rights to this work."),
    Notice("public-domain", "This is free and unencumbered software released into the public domain."),
    *[Notice(label, f"This program is free software: you can redistribute it and/or modify it under the terms of the "
                    f"{name} as published by the Free Software Foundation") for label, name in GNU.items()],
    *[Notice(label, f"This work is licensed under the {name}, version 3.") for label, name in GNU.items()],
    *[Notice(f"cc-{code.lower()}", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for code, name in CREATIVE_COMMONS.items()],
    *[Notice(f"cc-{code.lower()}", f"Licensed under CC {code} 4.0.") for code in CREATIVE_COMMONS],
)
CONTAINMENT = 0.85


def read_notices(table: DataFrame) -> list[Notice]:
    """Templates or phrases from a table with ``label`` and ``text``; rows with a null are left out.

    All of them are sent to every task, so the table should be a list of licenses, not of documents.
    """
    return [Notice(*row) for row in table.select("label", "text").dropna().distinct().orderBy("label", "text").collect()]


def _words(text: str) -> np.ndarray:
    run = Run(pa.array([text]))
    return run.hashes(*run.words(), lower=True)


def word_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the sorted hashes ``words`` occurs in all texts."""

    def count(batches):
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for part in runs(batch):
                run = Run(part.column("text"))
                found = run.hashes(*run.words(), lower=True)
                place = np.searchsorted(words, found)
                place[place == len(words)] = 0
                total += np.bincount(place[words[place] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    result = np.zeros(len(words), np.int64)
    for row in rows:
        result[row["word"]] = row["n"]
    return result


def scan_licenses(docs: DataFrame, templates: Sequence[Notice] = TEMPLATES, phrases: Sequence[Notice] = PHRASES,
                  containment: float = CONTAINMENT, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the places of phrases and the labels of phrases and templates found.

    Adds ``n_words``, ``n_phrases`` (places where a phrase stands), ``first_word`` and ``last_word``
    (the smallest and largest start of those, null without any), ``phrase_labels``, ``labels`` (with
    those of templates), both sorted lists, and ``score``: 1 with a phrase, else the largest share of
    a labelled template's words in a block, else 0. A notice gets one template label, that of the closest; a
    phrase within it keeps its own. Null texts count as empty. ``keep`` names the columns
    of ``docs`` to return, by default all.
    """
    sets = [np.unique(_words(t.text)) for t in templates]
    vocabulary = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
    order = np.lexsort((vocabulary, word_counts(docs, vocabulary))) if len(vocabulary) else np.zeros(0, int)
    rank = np.empty(len(vocabulary), np.int64)
    rank[order] = np.arange(len(vocabulary))  # 0 for the rarest word
    sets = [np.sort(rank[np.searchsorted(vocabulary, s)]) for s in sets]
    opening = [rank[np.searchsorted(vocabulary, _words(t.text)[0])] for t in templates]
    needed = [ceil(containment * len(s)) for s in sets]
    prefix = np.zeros(len(vocabulary) + 1, bool)
    for s, least in zip(sets, needed, strict=True):
        prefix[s[:len(s) - least + 1]] = True
    telling = [np.unique(np.concatenate([s[:0], *[  # words that near relatives under another label lack
        np.setdiff1d(s, o) for other, o in zip(templates, sets, strict=True)
        if other.label != t.label and len(np.intersect1d(s, o)) >= containment * len(s)]])) for t, s in zip(templates, sets, strict=True)]
    spans = [ceil(len(_words(t.text)) / containment) for t in templates]
    wanted = [(p.label, _words(p.text)) for p in phrases]

    def match(template: int, ranks: np.ndarray, start: int, end: int):
        """The template's match among the words from ``start`` to ``end``, or nothing: how close, where and its label."""
        s = sets[template]
        shared, first = np.unique(ranks[start:end], return_index=True)
        own = np.isin(shared, s)
        shared, first = shared[own], first[own]
        if len(shared) >= needed[template] and np.isin(telling[template], shared).all():
            begin, end = start + int(first.min()), start + int(first.max()) + 1
            yield (-len(shared) / len(s), -len(shared), end - begin, ranks[begin] != opening[template], begin, end,
                   templates[template].label)

    def best_templates(block: np.ndarray, size: int):
        """Templates that a block may hold, given the sorted ranks of its template words and its size."""
        for template, (s, least) in enumerate(zip(sets, needed, strict=True)):
            if size < least or len(block) < least:
                continue
            start = s[np.isin(s[:len(s) - least + 1], block).argmax()]
            if start in block and len(s) - np.searchsorted(s, start) >= least:
                yield template

    def closest(matches: list[tuple]):
        """The best match at each place, as its label and share."""
        taken: list[tuple[int, int]] = []
        for share, *_, start, end, label in sorted(matches):
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                yield label, -share

    def best_stretches(ranks: np.ndarray, ends: np.ndarray):
        """Matches in stretches of words, given each word's rank and the end of its text."""
        place = np.arange(len(ranks))
        for template, (s, least, span) in enumerate(zip(sets, needed, spans, strict=True)):
            own = np.zeros(len(vocabulary) + 1, bool)
            own[s] = True
            own = own[ranks]
            before = np.concatenate([[0], np.cumsum(own)])
            to = np.minimum(place + span, ends)
            starts = np.flatnonzero(own & (before[to] - before[:-1] >= least))
            if not len(starts):
                continue
            at = np.flatnonzero(own)
            at = at[np.argsort(ranks[at], kind="stable")]
            last = np.full(len(ranks), -1)  # where the same word stood before
            again = ranks[at[1:]] == ranks[at[:-1]]
            last[at[1:][again]] = at[:-1][again]
            shared = np.zeros(len(starts), np.int64)
            for i in range(span):
                spot = np.minimum(starts + i, len(ranks) - 1)
                shared += (starts + i < to[starts]) & own[spot] & (last[spot] < starts)
            for start in starts[shared >= least].tolist():
                yield from match(template, ranks, start, int(to[start]))

    def scan(part: pa.RecordBatch) -> dict:
        run = Run(part.column("text"))
        starts, ends = run.words()
        words, counts = run.hashes(starts, ends, lower=True), run.per_text(starts)
        begins = np.cumsum(counts) - counts
        base, labels, score = ([set() for _ in range(len(run))] for _ in range(3))
        spots = []
        for size in {len(w) for _, w in wanted}:
            grams, at = windows(words, counts, size)
            for label, phrase in wanted:
                if len(phrase) == size:
                    hits = at[grams == windows(phrase, np.array([size]), size)[0]]
                    of = np.searchsorted(begins + counts, hits, "right")
                    spots.append((of, hits - begins[of]))
                    for i in np.unique(of):
                        base[i].add(label)
        of, place = (np.concatenate(x) for x in zip(*spots, strict=True)) if spots else (np.zeros(0, int),) * 2
        first, last = np.full(len(run), np.iinfo(np.int64).max), np.full(len(run), -1)
        np.minimum.at(first, of, place)
        np.maximum.at(last, of, place)

        if len(vocabulary):
            spot = np.searchsorted(vocabulary, words)
            spot[spot == len(vocabulary)] = 0
            ranks = np.where(vocabulary[spot] == words, rank[spot], len(vocabulary))
            _, line_ends = run.lines()
            line_of = np.searchsorted(line_ends, starts)
            text_of = np.repeat(np.arange(len(run)), counts)
            matches = defaultdict(list)
            for line in np.unique(line_of[prefix[ranks]]):
                a, b = np.searchsorted(line_of, [line, line + 1])
                block = np.unique(ranks[a:b])
                for template in best_templates(block[block < len(vocabulary)], len(np.unique(words[a:b]))):
                    matches[text_of[a]].extend(match(template, ranks, a, b))
            for found in best_stretches(ranks, np.repeat(begins + counts, counts)):
                matches[text_of[found[4]]].append(found)
            for i, found in matches.items():
                for label, share in closest(found):
                    labels[i].add(label)
                    score[i].add(share)
        n = np.bincount(of, minlength=len(run))
        text_list = pa.list_(pa.string())
        return {"n_words": counts.astype(np.int64), "n_phrases": n.astype(np.int64),
                "first_word": pa.array(first, mask=n == 0), "last_word": pa.array(last, mask=n == 0),
                "phrase_labels": pa.array([sorted(x) for x in base], text_list),
                "labels": pa.array([sorted(x | y) for x, y in zip(base, labels, strict=True)], text_list),
                "score": np.array([1.0 if b else max(s, default=0.0) for b, s in zip(base, score, strict=True)])}

    names = T.ArrayType(T.StringType())
    return map_texts(docs, scan, fields(
        *[(n, T.LongType()) for n in ("n_words", "n_phrases", "first_word", "last_word")],
        ("phrase_labels", names), ("labels", names), ("score", T.DoubleType())), keep=keep)
