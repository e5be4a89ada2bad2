"""Phrases against a plain count of every n-gram. All texts are made up."""

import random
import re
from collections import Counter

from homestat.llm import collocations

LOWER = {65 + i: 97 + i for i in range(26)}


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least}
    found = []
    for (lang, *words), a in frequent.items():
        if len(words) < 2:
            continue
        n, size = totals[lang], len(words)
        around = [c for p, c in frequent.items() if p[0] == lang and len(p) - 1 > size and any(list(p[i:i + size]) == words for i in range(1, len(p) - size + 1))]
        if around and max(around) >= a:
            continue
        halves = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, size)]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(halves))
        found.append((lang, score, a, " ".join(words), left, right, n))
    rows = []
    for lang in sorted(totals):
        mine = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[1], -f[2], f[3].encode()))[:top]
        rows += [(lang, i + 1, text, a, left, right, n, score) for i, (_, score, a, text, left, right, n) in enumerate(mine)]
    return rows


def texts(seed=3):
    r = random.Random(seed)
    vocabulary = ["The", "the", "of", "Éa", "éa", "rain", "in", "spain", "falls", "a\x1cb"] + [f"rare{i}" for i in range(200)]
    phrases = ["mainly on the plain", "New York City", "the the the the the the", "kick the bucket list now please"]
    rows = []
    for _ in range(300):
        words = [r.choice(vocabulary[:10] if r.random() < 0.7 else vocabulary) if r.random() < 0.8 else r.choice(phrases) for _ in range(r.randrange(0, 25))]
        text = "".join(w + r.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for w in words)
        rows.append((r.choice(["en", "en", "de", None]), text))
    return rows + [("en", None), ("en", ""), ("fr", "only once"), (None, "..,;"), rows[0], rows[0], ("und", "mainly on the plain")]


def test_phrases_equal_a_plain_count(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for least, top in ((12, 2000), (5, 20)):
        assert sorted(map(tuple, collocations.collocations(docs, least, top).collect())) == plain(rows, least, top)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = texts(4)
    docs = spark.createDataFrame(rows, "lang string, text string")
    real = collocations._filter
    monkeypatch.setattr(collocations, "_filter", lambda names, column: real(names, column) | True)
    assert sorted(map(tuple, collocations.collocations(docs, 12).collect())) == plain(rows, 12, 2000)


def test_an_empty_table_gives_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
