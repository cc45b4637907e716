"""Groups of near-duplicate documents, by SimHash with pigeonring filtering.

A text's fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the
text's word shingles.  Texts that differ little get fingerprints that differ in few bits.
Fingerprints within ``DISTANCE`` bits are linked, and a group is all that links connect.

Equal fingerprints are one class, so copies cost no more than one document.  Candidates among the
classes come from the pigeonring principle.  Cut the 64 bits into a ring of ``SEGMENTS`` segments.
If two fingerprints differ in at most ``DISTANCE`` bits, then at one segment a chain begins whose
first ``l`` segments differ, for every ``l``, in at most their share ``l * DISTANCE / SEGMENTS``.
With 3 bits and 4 segments that is no bit in the first segment, one in the first two, two in
the first three.  So:

1. The first segment agrees, and of four quarters of the second one at least three.  These
   28 bits are the key under which candidates meet, 16 keys for each fingerprint.
2. Candidates must keep the budgets of their chain before all their bits are compared.

Fingerprints that share a key differ in at most 36 places.  Where many share one, the
free bits are cut into four parts again, one of which must agree, until a group is small: after
enough cuts so few bits are free that no more fingerprints can share the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.llm.small_groups import in_small_groups, whole_groups
from offsetlens.llm.text_arrays import batches_of, runs
from offsetlens.operators.components import connected_components
from offsetlens.storage import materialize

DISTANCE, SEGMENTS = 3, 4
WIDTH = 64 // SEGMENTS
#: Fingerprints that one task compares with each other.  Keys are cut until so few bits are free that no more can share one.
GROUP = 4096
SEED = 42

_ALL = (1 << 64) - 1


def _bits(start: int, length: int) -> int:
    """A mask of ``length`` bits from ``start``, around the ring."""
    return sum(1 << (i % 64) for i in range(start, start + length))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


#: The bits of each key, with the segment at which its chain begins.
KEYS = [
    (ring, _bits(ring * WIDTH, 2 * WIDTH) & ~_bits((ring + 1) * WIDTH + quarter * WIDTH // 4, WIDTH // 4))
    for ring in range(SEGMENTS)
    for quarter in range(4)
]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    shingles = zip(*(words[i : i + count] for i in range(shingle_words)), strict=True) if count > 1 else [words]
    votes = np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64, count)
    for i in range(0, count, 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * votes > count).view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in runs(batches):
            texts = (data[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True))
            found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, rows.num_rows)
            yield batches_of(schema, doc_id=rows.column("doc_id").cast(pa.int64()), bits=found.view(np.int64))

    return run, "doc_id long, bits long"


def _near(x: np.ndarray, y: np.ndarray, ring: int) -> np.ndarray:
    """Which of ``x`` and ``y`` are linked, and keep the budgets of the chain that begins at ``ring``."""
    apart = x ^ y
    near = np.ones(apart.shape, bool)
    for length in range(1, SEGMENTS):
        chain = np.uint64(_bits(ring * WIDTH, length * WIDTH))
        near &= np.bitwise_count(apart & chain) <= length * DISTANCE // SEGMENTS
    near[near] = np.bitwise_count(apart[near]) <= DISTANCE
    return near


def _spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group of fingerprints under a key, links that connect all that any links connect."""
    for table, begins in whole_groups(batches, ["ring", "mask", "value"]):
        bits = table.column("bits").to_numpy().view(np.uint64)
        rings = table.column("ring").to_numpy()
        found = []
        for i, j in zip(begins[:-1], begins[1:], strict=True):
            waiting = np.arange(i, j)
            reached: list[int] = []
            while len(waiting):
                at = reached.pop() if reached else waiting[0]
                waiting = waiting[waiting != at]
                near = _near(bits[waiting], bits[at], rings[i])
                found += [(bits[at], bits[k]) for k in waiting[near]]
                reached += waiting[near].tolist()
                waiting = waiting[~near]
        links = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _finer(mask: int) -> list[int]:
    """``mask`` with a quarter of its free bits added, for each quarter."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * i // SEGMENTS for i in range(SEGMENTS + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _with_finer_keys(rows: DataFrame) -> DataFrame:
    masks = [r["mask"] for r in rows.select("mask").distinct().collect()]  # the same few for all rows
    finer = rows.sparkSession.createDataFrame(
        [(m, [_signed(f) for f in _finer(m & _ALL)]) for m in masks], "mask long, finer array<long>"
    )
    return rows.join(F.broadcast(finer), "mask").select(
        "bits", "ring", F.explode("finer").alias("mask")
    ).withColumn("value", F.col("bits").bitwiseAND(F.col("mask")))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each of the distinct ``bits`` that has others within ``DISTANCE``."""
    keys = F.explode(F.array(*(F.struct(F.lit(r).alias("ring"), F.lit(_signed(m)).alias("mask")) for r, m in KEYS)))
    keyed = fingerprints.select("bits", keys.alias("key")).select(
        "bits", "key.ring", "key.mask", F.col("bits").bitwiseAND(F.col("key.mask")).alias("value")
    )
    groups = in_small_groups(keyed, ["ring", "mask", "value"], F.col("members") > GROUP, _with_finer_keys)
    return connected_components(groups.mapInArrow(_spanning_links, "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; a text with fewer
    words than a shingle is one shingle.  Null, empty and blank texts have fingerprint zero
    and are linked like any others.  ``component_id`` is the smallest ``doc_id`` of the
    document's group.  Rows that repeat a ``doc_id`` are each linked by their own text.  Rows without
    ``doc_id`` link nothing; theirs is the group of documents with the same fingerprint, or null.
    Other columns are not read.
    """
    fingerprints, columns = _fingerprints(shingle_words)
    marked = materialize(docs.select("doc_id", "text").mapInArrow(fingerprints, columns))
    classes = materialize(marked.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("least")))
    placed = materialize(
        classes.join(linked_fingerprints(classes), F.col("bits") == F.col("node"), "left").select(
            "bits", "least", F.coalesce("component", "bits").alias("component")
        )
    )
    labels = placed.join(
        placed.groupBy("component").agg(F.min("least").alias("component_id")), "component"
    ).select("bits", "component_id")
    return marked.join(labels, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
