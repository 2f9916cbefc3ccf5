"""Phrase mining against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import collocations


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 4))) for _ in range(40)] + ["Up", "\x1cq", " "]
    fixed = ["New York City Hall", "to be or not", "one two three four five six seven"]
    texts = []
    for _ in range(150):
        parts = draw.choices([*words, *fixed], weights=[3] * len(words) + [20] * 3, k=draw.randint(0, 60))
        texts.append("".join(p + draw.choice([" ", "  ", "\t", " ", ", ", ".", "\n"]) for p in parts))
    odd = [None, "", " . ", "x" * 5000, "la " * 400]
    return [(i, text, draw.choice(["en", "de", None, "und"])) for i, text in enumerate([*texts, *odd])]


def expected(rows, threshold, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= threshold}
    inside = {(q[0], *q[i : i + k]) for q, b in frequent.items() for k in range(2, len(q) - 1) for i in range(1, len(q) - k + 1)
              if b >= counts[(q[0], *q[i : i + k])]}
    found = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) in inside:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("table", [1 << 20, 1 << 17])
def test_phrases_match_brute_force(spark, rows, monkeypatch, table):
    monkeypatch.setattr(collocations, "HELD_PHRASES", 500)
    monkeypatch.setattr(collocations, "TABLE_BITS", (table, table))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"phrase": F.lit(1), "n": F.lit("x")}).repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, threshold=12, top=15).collect()))
    assert got == expected(rows, 12, 15) and len({r[0] for r in got}) == 3
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_item():
    draw = np.random.default_rng(6)
    items = np.concatenate([draw.zipf(1.3, 30_000) % 9000, draw.integers(10_000, 90_000, 30_000)])
    draw.shuffle(items)
    values, counts = np.unique(items, return_counts=True)
    for capacity in (len(items) // 50, 16):
        summary = collocations.MisraGries(50, capacity)
        for part in np.array_split(items, 40):
            summary.merge(*np.unique(part, return_counts=True))
        assert set(values[counts >= 50]) <= set(summary.survivors().tolist())
        assert summary.taken > 0 and (summary.capacity == capacity or capacity == 16)


def test_scores_beyond_64_bits_are_exact(spark):
    """The arithmetic of a score with counts as of a very large corpus."""
    a, n, l, r = 10**12 + 7, 9 * 10**13 + 1, 2 * 10**12 + 3, 10**12 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").select(collocations.score_of()).first()
    assert row[0] == 1000 * a * n // (l * r)
