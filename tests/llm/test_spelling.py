"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martlet.llm.spelling import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(texts, letters, count):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= letters and k >= count}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}
    root = {}
    for w in n:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("block", [4096, 7])
def test_variants_equal_all_pairs(spark, block):
    # Invented words over few letters, so that many are one edit apart.
    dice = random.Random(5)
    words = ["".join(dice.choices("abcÉé", k=dice.randint(3, 6))) for _ in range(250)] + ["q" * 5000, "q" * 4999]
    words += ["nation", "nations", "natian", "natiän", "ÀÀÀÀ", "Nation"]
    texts = [None, "", " 12 - "] + [" ".join(dice.choices(words, [1 + k % 60**2 for k in range(len(words))], k=60)) for _ in range(150)]
    texts += ["nation nations" * 3, "x nation, " * 300]
    rows = [(1, t, "clash") for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = spelling_variants(docs, 3, 2, block).collect()
    assert len(found) > 200
    assert {tuple(r) for r in found} == _expected(texts, 3, 2)


def test_no_documents_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
