"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from viewlytics.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_force(texts, min_length=6, min_count=5, dominance=5):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                     for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    out = {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(word, w))
        form = around[0][1] if around and -around[0][0] >= dominance * n else None
        out[word] = form, n, len(around), counts.get(form)
    roots = {}
    for word in out:
        root = word
        while out[root][0]:
            root = out[root][0]
        roots[word] = root
    return {(w, form, roots[w], *rest) for w, (form, *rest) in out.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up words: chains of ever rarer variants, ties, accents, capitals, and long words of one letter."""
    rng = np.random.default_rng(4)
    rows = ["letters " * 2000 + "lettters " * 300 + "letttters " * 40 + "letttterz " * 6, "Straße Straßen " * 7, None, "",
            "ÀÉÎÕÜ÷ àéîõü÷ " * 30, "x" * 300 + " " + "x" * 299 + " " + "x" * 150 + "y" + "x" * 149, "short words " * 9]
    rows += [rows[-2]] * 5
    pool = ["".join(rng.choice(list("abé"), rng.integers(6, 9))) for _ in range(400)]
    rows += [" ".join(rng.choice(pool, 300)) for _ in range(12)]
    return rows


@pytest.mark.parametrize("most", [spelling.MOST_BLOCKS, 40])
def test_variants_equal_all_pairs(spark, texts, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    want = variants_by_force(texts)
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert ("letttterz", "letttters", "letters", 6, 1, 40) in want


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
