"""Test items that leaked into documents, found by size-partitioned MinHash containment.

A short item inside a long document is nearly all contained in it, although
their similarity is tiny.  So the search measures containment: the share of
the item's word shingles that the document holds.

Items are partitioned by the size of their shingle set.  In each partition an
item is sketched by the minima of its set under one hash order, just as many as
the partition's size asks for: of an item whose share ``threshold`` lies in a
document, at most ``(1 - threshold) * size`` shingles are missing, so with one
minimum more than that, at least one is in the document.  The search thus
loses no item; documents that hold a minimum are compared with the item's full set.
An item with fewer words than a shingle is a single shingle of just its words, and documents
are searched for sequences of that length too.

Documents are only scanned, never shuffled.  Items go to all tasks in blocks
of at most ``BLOCK_SHINGLES`` shingles (about 50 MB), one scan per block, so
a larger benchmark costs more scans, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.llm.text_arrays import batches_of, runs, shingles, words
from offsetlens.storage import materialize

BLOCK_SHINGLES = 3_000_000
_FILTER_BITS = 22


class SizedItems:
    """Sets of equally long shingles with their minima, and a filter that most other shingles fail."""

    def __init__(self, items: list[tuple[int, bytes]], threshold: float):
        self.ids = [i for i, _ in items]
        self.sets = [np.frombuffer(s, np.uint64) for _, s in items]
        self.threshold = threshold
        sizes = np.array([len(s) for s in self.sets], np.int64)
        largest = (1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)).astype(np.int64)
        minima = np.minimum(np.floor((1 - threshold) * largest + 1e-9).astype(np.int64) + 1, sizes)
        found = np.concatenate([s[:m] for s, m in zip(self.sets, minima, strict=True)])
        order = np.argsort(found, kind="stable")
        self.minima = found[order]
        self.item_of = np.repeat(np.arange(len(items)), minima)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.minima >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, values: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        """Row, item and number of shared shingles of each contained item."""
        at = np.flatnonzero(self.filter[values >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.minima, values[at], side) for side in ("left", "right"))
        at, low, high = at[high > low], low[high > low], high[high > low]
        rows = np.searchsorted(bounds, at, "right") - 1
        pairs = {(int(r), int(self.item_of[k])) for r, a, b in zip(rows, low, high, strict=True) for k in range(a, b)}
        found, last, held = [], -1, values[:0]
        for row, item in sorted(pairs):
            if row != last:
                last, held = row, np.unique(values[bounds[row] : bounds[row + 1]])
            shared = int(np.isin(self.sets[item], held, assume_unique=True).sum())
            if shared >= self.threshold * len(self.sets[item]) - 1e-9:
                found.append((row, item, shared))
        return found


class ItemBlock:
    """Some items, by the number of words in their shingles."""

    def __init__(self, items: list[tuple[int, int, bytes]], threshold: float):
        sizes = {size for _, size, _ in items}
        self.items = {n: SizedItems([(i, s) for i, size, s in items if size == n], threshold) for n in sizes}

    def search(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Row, item id, shared and all shingles of each item contained in the rows' words."""
        return sorted(
            (row, items.ids[item], shared, len(items.sets[item]))
            for size, items in self.items.items()
            for row, item, shared in items.search(*shingles(hashes, first, size))
        )


def _item_blocks(items: DataFrame, shingle_words: int, threshold: float) -> Iterator[ItemBlock]:
    """The items in blocks of bounded size, read one partition at a time."""
    schema = pa.schema([("item_id", pa.int64()), ("size", pa.int32()), ("shingles", pa.binary())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in runs(batches):
            hashes, first = words(data, offsets)
            sizes = np.minimum(np.diff(first), shingle_words)
            for size in np.unique(sizes[sizes > 0]):
                values, bounds = shingles(hashes, first, int(size))
                these = np.flatnonzero(sizes == size)
                yield batches_of(
                    schema,
                    item_id=rows.column("item_id").cast(pa.int64()).take(pa.array(these)),
                    size=[size] * len(these),
                    shingles=[np.unique(values[bounds[i] : bounds[i + 1]]).tobytes() for i in these],
                )

    block, size = [], 0
    known = items.where("item_id IS NOT NULL").select("item_id", "text")
    for row in known.mapInArrow(sets, "item_id long, size int, shingles binary").toLocalIterator():
        block.append((row["item_id"], row["size"], bytes(row["shingles"])))
        size += len(row["shingles"]) // 8
        if size >= BLOCK_SHINGLES:
            yield ItemBlock(block, threshold)
            block, size = [], 0
    if block:
        yield ItemBlock(block, threshold)


def contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` of the item, and ``containment``.

    One row for each document row and item of which it holds at least the share
    ``threshold``.  Words are lower-cased (A-Z) and separated by white space.
    Of an item with fewer words than a shingle, the document must hold all words in a row; leave out items
    that are too short to tell.  Items without words or ``item_id`` are never found, nor are any in null
    or empty texts.  Repeated rows give repeated results.
    Other columns are not read.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_shared", pa.int64()), ("n_shingles", pa.int64())]
    )
    columns = "doc_id long, item_id long, n_shared long, n_shingles long"
    found = docs.sparkSession.createDataFrame([], columns)
    for block in _item_blocks(items, shingle_words, threshold):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in runs(batches):
                hits = sent.value.search(*words(data, offsets))
                if hits:
                    yield batches_of(
                        schema,
                        doc_id=rows.column("doc_id").cast(pa.int64()).take(pa.array([hit[0] for hit in hits])),
                        item_id=[hit[1] for hit in hits],
                        n_shared=[hit[2] for hit in hits],
                        n_shingles=[hit[3] for hit in hits],
                    )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, columns))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def without_contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, with all their columns.

    Each block of items after the first starts from rows written between them, so a task
    never holds more than one.
    """
    for i, block in enumerate(_item_blocks(items, shingle_words, threshold)):
        if i:
            docs = materialize(docs)
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in runs(batches):
                clean = np.ones(rows.num_rows, bool)
                clean[[hit[0] for hit in sent.value.search(*words(data, offsets))]] = False
                yield rows.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
