"""Phrases, compared with a plain count of all n-grams."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martkit.llm import phrases

LOWER = {65 + k: 97 + k for k in range(26)}


def plain(rows, least, top, absorbed=100, longest=5):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    for lang, own in f.items():
        found = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        gone = {p[a:b] for p, many in found.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1)
                if b - a < len(p) and 100 * many >= absorbed * own[p[a:b]]}
        scored = []
        for p, a in found.items():
            if p not in gone:
                score, _, l, r = min((1000 * a * n[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n[lang], -score


@pytest.mark.parametrize("least, top, absorbed", [(1, 10**6, 100), (7, 50, 100), (20, 10**6, 60)])
def test_phrases_match_a_plain_count(spark, monkeypatch, least, top, absorbed):
    monkeypatch.setattr(phrases, "PART_BYTES", 200_000)
    draw = random.Random(8)
    words = ["New", "new", "YORK", "\u00c9t\u00e9", "\u00e9t\u00e9", "it's", "a-b", "of", "the", "x" * 70_000]
    rows = [(None, "en"), ("", "en"), (" .\n\t", None), ("alone", "xx"), ("same words " * 300, "und")]
    for k in range(300):
        text = "".join(draw.choice(words[:9]) + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(draw.randrange(40)))
        rows.append((text, draw.choice(["en", "de", None])))
    rows += [(f"{words[9]} of {words[9]}", "en")] * 8 + rows[-5:]
    table = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = phrases.collocations(table, least=least, top=top, absorbed=absorbed)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, least, top, absorbed))


@pytest.mark.parametrize("size, amount, part_bits", [(1, 5, 0), (2, 3000, 0), (3, 70_000, 3), (5, 40, 9)])
def test_filters_lose_nothing(size, amount, part_bits):
    draw = np.random.default_rng(amount)
    grams = draw.integers(0, 2**64, (amount, size), np.uint64)
    assert (phrases.permuted(phrases.permuted(grams)) == grams).all()
    grams, counts = phrases.summed(phrases.permuted(grams), draw.choice([1, 2, 254, 255, 256, 10**12], amount))
    rows = phrases.packed(grams, counts, part_bits).to_pylist()
    back = [np.concatenate(c) for c in zip(*[phrases.unpacked(row, size) for row in rows])]
    assert (back[0] == grams).all() and (back[1] == counts).all()


def test_different_ngrams_that_begin_alike_stay_apart():
    grams = np.array([[7, 1], [7, 2], [7, 1], [3, 1]], np.uint64)
    summed, counts = phrases.summed(grams, np.ones(4, np.int64))
    assert dict(zip(map(tuple, summed.tolist()), counts.tolist())) == {(3, 1): 1, (7, 1): 2, (7, 2): 1}


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
