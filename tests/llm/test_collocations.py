"""Phrase mining against direct counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendroll.llm import collocations


def count_directly(rows, least, longest, best):
    """Every phrase counted by brute force, scored with unbounded integers."""
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        outer = Counter()
        for p, n in frequent.items():
            for inner in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                outer[inner] = max(outer[inner], n)
        scored = []
        for p, a in frequent.items():
            if outer[p] < a:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, total[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of a few words in two languages and none, with a hot phrase, punctuation and odd white space."""
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta", "gamma", "délta", "x", " y", "10%", "ZÉ"]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", ".", "\n"], p=[0.7, 0.06, 0.06, 0.06, 0.06, 0.06]) for _ in range(n))
    out = [(say(int(n)), rng.choice(["en", "fr"])) for n in rng.integers(0, 80, 150)]
    out += [("one hot phrase of five words", "en")] * 60 + [(say(20000), None), (None, "en"), ("", None), (" . ", "de"), ("und", "und")]
    return [(t, None if lang is None else str(lang)) for t, lang in out]


@pytest.mark.parametrize("least", [1, 7, 40])
@pytest.mark.parametrize("best", [10, 100000])
def test_equals_direct_counting(spark, rows, least, best):
    data = [(i, t, lang, "a", 1) for i, (t, lang) in enumerate(rows)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, phrase string, n int").repartition(4)
    got = collocations.collocations(docs, least=least, best=best)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == count_directly(rows, least, 5, best)


def test_sample_does_not_matter(spark, rows, monkeypatch):
    """Results are the same where the sample proposes nothing, where it is the whole table, and where the bitmap is full."""
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    want = count_directly(rows, 20, 5, 50)
    for setting in ({"SAMPLE": 1 << 40}, {"SAMPLE": 1}, {"MAX_BITS": 64}, {"CHUNK": 1}):
        with monkeypatch.context() as patch:
            for name, value in setting.items():
                patch.setattr(collocations, name, value)
            assert sorted(map(tuple, collocations.collocations(docs, least=20, best=50).collect())) == want


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_products_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "", 4 * 10**17), ("en", "a", 10**17), ("en", "b", 10**17 + 1), ("en", "a b", 10**17 - 1)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, n long"))
    (row,) = collocations.collocations(None).collect()
    assert row.score == 1000 * (10**17 - 1) * 4 * 10**17 // (10**17 * (10**17 + 1))
