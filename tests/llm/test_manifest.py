"""The document manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from offsetlens.llm import manifest

COLUMNS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, tree STRING, part INT"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels: list[list[str]], i: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        first = i - i % 16
        found += level[first:i] + level[i + 1 : first + 16]
        i //= 16
    return found


@pytest.fixture(scope="module")
def rows():
    """Sources of 1 to 300 documents, one without a name; 257 leaves leave a run of a single node."""
    sizes = {None: 17, "": 1, "b": 300, "a": 257, "é": 2, "Z": 16}
    made, doc_id = [], 1000
    for source, size in sizes.items():
        for i in range(size):
            doc_id -= 1
            made.append((doc_id, None if i == 3 else f"Text {i} \n é", "en" if i % 2 else None, source, i, "x", 0))
    return made


def test_manifest_equals_a_plain_tree_and_finds_changed_texts(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    received = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.verified_documents(docs.withColumn("digest", received), "digest").collect()
    by_source = {}
    for r in sorted(rows):
        by_source.setdefault(r[3], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([_leaf(r[0], r[3], r[2], r[4], r[1]) for r in by_source[s]]) for s in sources}
    top = _levels([trees[s][-1][0] for s in sources])
    expected = {
        (r[0], trees[s][0][i], trees[s][-1][0], top[-1][0], _h(*_siblings(trees[s], i), *_siblings(top, n)))
        for n, s in enumerate(sources)
        for i, r in enumerate(by_source[s])
    }
    assert {tuple(r)[:5] for r in got} == expected and len(got) == len(rows)
    changed = {r[0] for r in rows if r[0] % 3 == 0 and r[1] is not None}
    assert {r["doc_id"] for r in got if not r["verified"]} == changed
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_odd_tables(spark, rows):
    docs = spark.createDataFrame([*rows[:20], *rows[:20], (None,) * 7], COLUMNS)
    found = manifest.document_manifest(docs)
    assert found.where(manifest.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 41
    assert manifest.document_manifest(docs.limit(0)).count() == 0
    one = manifest.document_manifest(docs.limit(1)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    with pytest.raises(ValueError, match="tree"):
        manifest.document_manifest(docs, ("tree",))
