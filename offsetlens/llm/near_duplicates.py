"""Groups of near-duplicate documents, by MinHash.

A document is the set of its word shingles.  Two documents are linked when
their sets' Jaccard similarity reaches the threshold, and a group is all that
links connect.

1. Every document gets a digest of its exact set.  Documents with equal sets
   are one class, and only the class's smallest ``doc_id`` goes on, so
   thousands of copies cost no more than one.
2. ``BANDS * ROWS`` universal hash functions each keep their minimum over the
   set.  Classes that agree in all minima of a band share a bucket; at
   similarity 0.8 all bands miss a pair with probability 3 in a million.
3. In each bucket every class is compared with the smallest one.  A candidate
   pair must agree in enough minima, and then on the full sets.
   The links found already join most buckets into one component.
4. Where a bucket still holds several components, the classes outside its
   largest component are compared with all others, in blocks of bounded size.
   Two classes are compared only in the first bucket that they share, and a
   block gives only the links that join something new, never all pairs.

Components are found by alternating large-star and small-star steps.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.llm.text_arrays import batches_of, mix, runs, shingles, words
from offsetlens.operators.components import connected_components
from offsetlens.storage import materialize

BANDS, ROWS = 32, 5
#: Agreement in minima varies around the similarity with a deviation of at most
#: 0.04; pairs this far below the threshold (five deviations) are not compared in full.
SIGNATURE_MARGIN = 0.2
#: Classes of one side of a block of a crowded bucket.
BLOCK = 256

_RANDOM = np.random.default_rng(7)
_SALTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def _minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each non-empty set: one row per set."""
    narrow = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(_SALTS), len(bounds)), np.uint32)
    hashed = np.empty_like(narrow)
    for i, (salt, factor) in enumerate(zip(_SALTS, _FACTORS, strict=True)):
        np.bitwise_xor(narrow, salt, out=hashed)
        np.multiply(hashed, factor, out=hashed)
        np.minimum.reduceat(hashed, bounds, out=out[i])
    return np.ascontiguousarray(out.T)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    values, bounds = shingles(*words(data, offsets), size)
    return [np.unique(values[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def _joined(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Non-empty sets end to end, and where each begins."""
    return np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])


def _sketch(size: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in runs(batches):
            sets = _sets(data, offsets, size)
            bands: list = [None] * len(sets)
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                minima = _minima(*_joined([sets[i] for i in full])).reshape(len(full), BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                for r in range(ROWS):
                    keys = mix(keys * np.uint64(31) + minima[:, :, r])
                for i, k in zip(full, keys.view(np.int64), strict=True):
                    bands[i] = k
            yield batches_of(
                schema,
                doc_id=rows.column("doc_id").cast(pa.int64()),
                n_shingles=[len(s) for s in sets],
                digest=[hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
                bands=bands,
            )

    return run, "doc_id long, n_shingles long, digest binary, bands array<long>"


def _full_sets(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary()), ("minima", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in runs(batches):
            sets = _sets(data, offsets, size)
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                minima = _minima(*_joined([sets[i] for i in full]))
                yield batches_of(
                    schema,
                    doc_id=rows.column("doc_id").cast(pa.int64()).take(pa.array(full)),
                    shingles=[sets[i].tobytes() for i in full],
                    minima=[m.tobytes() for m in minima],
                )

    return run, "doc_id long, shingles binary, minima binary"


def _similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union of two sorted sets."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    merged = np.concatenate([x, y])
    merged.sort()
    both = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * both >= percent * (len(merged) - both)


def _least_agreement(percent: int) -> int:
    return math.ceil((percent / 100 - SIGNATURE_MARGIN) * BANDS * ROWS)


def _confirmed(percent: int):
    least = _least_agreement(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("minima_a", "minima_b", "set_a", "set_b")]
            keep = [
                np.count_nonzero(np.frombuffer(p, np.uint32) == np.frombuffer(q, np.uint32)) >= least
                and _similar(x, y, percent)
                for p, q, x, y in zip(*columns, strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _block_links(percent: int):
    """Links between different components of two blocks of a bucket, as few as join them."""
    least = _least_agreement(percent)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["node", "shingles"])
        ids, sides, sets = block["node"].tolist(), block["side"].to_numpy(), block["shingles"].tolist()
        band = block["band"].iloc[0]
        minima = np.stack([np.frombuffer(m, np.uint32) for m in block["minima"]])
        component = pd.factorize(block["component"])[0]
        same_block = bool((block["low"] == block["high"]).iloc[0])
        found = []
        for i in np.flatnonzero(component != np.bincount(component).argmax()):
            others = (component != component[i]) & (same_block | (sides != sides[i]))
            near = np.flatnonzero(others)
            equal = minima[near] == minima[i]
            first_shared = equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
            for j in near[(equal.sum(axis=1) >= least) & (first_shared == band)]:
                if component[j] != component[i] and _similar(sets[i], sets[j], percent):
                    found.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Words are runs of bytes other than white space, A-Z lower-cased.  Texts with
    fewer words than a shingle are one shingle of all their words.
    ``component_id`` is the smallest ``doc_id`` of the document's group, and
    ``kept`` marks that document.  Null, empty and blank texts have no shingles and are
    linked with nothing.  Rows that repeat a ``doc_id`` are one document, linked
    with what any of them is linked with.  A row without ``doc_id`` is linked with
    nothing and kept.  Other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", "text")
    sketch, columns = _sketch(shingle_words)
    sketches = materialize(texts.mapInArrow(sketch, columns))
    known = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("node"))
    heads = known.join(classes, (known.digest == classes.digest) & (known.doc_id == classes.node), "left_semi")
    banded = heads.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "bucket"))
    ends = banded.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    buckets = ends.where("first < last")
    members = materialize(banded.join(buckets, "bucket").select("bucket", "band", "node", "first").distinct())

    full, columns = _full_sets(shingle_words)
    candidates = members.select(F.col("node").alias("doc_id")).distinct()
    sets = materialize(
        texts.join(candidates, "doc_id", "left_semi").mapInArrow(full, columns)
    )
    pairs = members.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = materialize(
        pairs.join(_one_end(sets, "a"), "a")
        .join(_one_end(sets, "b"), "b")
        .mapInArrow(_confirmed(percent), "a long, b long")
        .distinct()
    )
    components = connected_components(links)

    placed = members.join(components, "node", "left").select(
        "bucket", "band", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = (
        placed.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size"))
        .where("largest.size < size")
    )
    rest = materialize(placed.join(mixed, "bucket"))
    if rest.limit(1).count():
        more = materialize(_links_across(rest, sets, percent))
        if more.limit(1).count():
            components = connected_components(links.unionByName(more))

    labels = classes.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")
    )
    result = sketches.join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _one_end(sets: DataFrame, end: str) -> DataFrame:
    return sets.select(
        F.col("doc_id").alias(end),
        F.col("shingles").alias(f"set_{end}"),
        F.col("minima").alias(f"minima_{end}"),
    )


def _links_across(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a bucket, looked for in pairs of blocks of its classes.

    A bucket of one block is compared as a whole.  In a larger one the largest component has
    blocks of its own, which meet the blocks of the other classes but not each other.
    """
    crowded = F.col("size") > BLOCK
    apart = crowded & (F.col("component") == F.col("largest.component"))
    own = F.when(crowded, F.ceil(F.col("largest.size") / BLOCK)).otherwise(0).cast("int")
    others = F.ceil((F.col("size") - F.when(crowded, F.col("largest.size")).otherwise(0)) / BLOCK).cast("int")
    dealt = rest.select(
        "*", apart.alias("apart"), own.alias("own"), others.alias("others"), F.xxhash64("node").alias("deal")
    )
    dealt = dealt.select(
        "bucket", "band", "node", "component",
        F.expr("int(if(apart, pmod(deal, own), own + pmod(deal, others)))").alias("side"),
        F.explode(F.expr("sequence(if(apart, own, 0), own + others - 1)")).alias("other"),
    )
    dealt = dealt.select(
        "bucket", "band", "node", "component", "side",
        F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
    )
    return (
        dealt.join(sets, dealt.node == sets.doc_id)
        .select("bucket", "band", "low", "high", "node", "component", "side", "shingles", "minima")
        .groupBy("bucket", "low", "high")
        .applyInPandas(_block_links(percent), "a long, b long")
        .distinct()
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each group of near duplicates."""
    dropped = near_duplicate_groups(docs, shingle_words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
