"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from offsetlens.llm import simhash


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(ids: list[int], bits: list[int]) -> dict[int, int]:
    root = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for i, x in zip(ids, bits, strict=True):
            for j, y in zip(ids, bits, strict=True):
                if root[j] > root[i] and (x ^ y).bit_count() <= 3:
                    root[j] = root[i]
                    changed = True
    return root


def test_groups_equal_the_components_of_all_close_pairs(spark):
    """Made-up texts: copies, texts with few changes, blank and very short ones, odd characters."""
    random.seed(4)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "Ça va\x0bbien ici oui", "a b c"]
    for _ in range(25):
        words = random.choices([f"w{i}" for i in range(300)], k=400)
        texts.append(" ".join(words))
        for _ in range(3):
            words[random.randrange(400)] = "changed"
            texts.append("\t ".join(words))
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "no id", "x", 0), (None, "one", "x", 0)], "doc_id INT, text STRING, bits STRING, ring INT")
    got = simhash.simhash_groups(docs.repartition(3)).collect()
    bits = [_fingerprint(t) for t in texts]
    group = _groups(list(range(len(texts))), bits)
    assert len(set(group.values())) < len(set(bits))
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
        (i, f"{b:016x}", group[i]) for i, b in enumerate(bits)
    }
    assert sorted(r["component_id"] or -1 for r in got if r["doc_id"] is None) == [-1, 3]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group", [20, 4096])
def test_links_among_crowded_fingerprints_are_complete(spark, monkeypatch, group):
    """Fingerprints close around a few centres, so that many share a key and keys must get finer."""
    monkeypatch.setattr(simhash, "GROUP", group)
    random.seed(group)
    bits = set()
    for _ in range(6):
        centre = random.getrandbits(64)
        bits |= {centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 7))) for _ in range(60)}
    bits = sorted(bits)
    given = spark.createDataFrame([(np.uint64(b).astype(np.int64).item(),) for b in bits], "bits LONG")
    got = {r["node"] % (1 << 64): r["component"] for r in simhash.linked_fingerprints(given).collect()}
    group_of = _groups(list(range(len(bits))), bits)
    together = {}
    for i, b in enumerate(bits):
        together.setdefault(group_of[i], set()).add(got.get(b, b))
    assert all(len(names) == 1 for names in together.values())
    assert len({name for names in together.values() for name in names}) == len(together) < len(bits)
