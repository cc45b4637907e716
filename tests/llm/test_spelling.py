"""Spelling variants against all pairs of words, on small made-up word lists."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from offsetlens.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words: list[str], length: int, count: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= length and c >= count}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(others, key=lambda x: (-n[x], x)) for w, others in near.items() if others}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), c, len(near[w]), n.get(form.get(w))) for w, c in n.items()}


@pytest.mark.parametrize("group", [3, 10_000])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, group):
    """Few letters give runs, ties, chains of forms, and (with small groups) windows of one position."""
    monkeypatch.setattr(spelling, "GROUP", group)
    random.seed(3)
    words = ["".join(random.choices("abé", k=random.randint(2, 6))) for _ in range(3000)]
    words += ["x" * 3000] * 4 + ["x" * 1500 + "y" + "x" * 1499] * 2 + ["x" * 2999] * 2
    given = spark.createDataFrame([(w, 1) for w in [*words, None]], "word STRING, n INT").repartition(4)
    got = spelling.spelling_variants(given, least_length=3, least_count=2).collect()
    assert {tuple(r) for r in got} == _expected(words, 3, 2)
    assert len(got) == len({r["word"] for r in got})


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Don't STOP, Élan-vital×2 naïve_x\nŒuvre ÿ"), (2, None), (3, ""), (None, "word")], "doc_id INT, text STRING"
    )
    got = spelling.document_words(docs.withColumn("word", F.lit("clash"))).collect()
    assert [tuple(r) for r in got] == [
        (1, "don"), (1, "t"), (1, "stop"), (1, "Élan"), (1, "vital×"), (1, "naïve"), (1, "x"), (1, "uvre"), (1, "ÿ"),
        (None, "word"),
    ]


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word STRING")).count() == 0
