"""Shards along a Hilbert curve over document metadata.

Each dimension is quantised to ``2 ** BITS`` levels with about equally many
documents.  The Hilbert curve visits all cells of that grid so that cells near each
other on the curve are near in every dimension.  Documents sorted along
it and cut into runs of equal length give files that each cover a small range of
every dimension, and readers that filter on any of them skip most files.

Only ids and metadata are sorted, never texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetlens.llm.text_arrays import batches_of
from offsetlens.operators.ordinal import with_row_index
from offsetlens.storage import materialize

BITS = 8


def hilbert_index(levels: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates.

    Bit by bit from the top, each coordinate's bit turns or mirrors the lower bits
    so that the curve goes on where the last cell ended; the coordinates' bits, as a
    Gray code, then give the position.
    """
    x = levels.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            mirrored = (axis >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    position = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            position = (position << 1) | ((axis >> bit) & 1)
    return position


def _is_number(docs: DataFrame, name: str) -> bool:
    return isinstance(docs.schema[name].dataType, T.NumericType)


def _sortable(docs: DataFrame, name: str) -> Column:
    """The column as a double, or as the bytes of its whole text behind a mark; null comes first."""
    if _is_number(docs, name):
        return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")), F.lit(-1e300))
    text = F.concat(F.lit("=").cast("binary"), F.col(name).cast("string").cast("binary"))
    return F.coalesce(text, F.lit("").cast("binary"))


def _text_cuts(docs: DataFrame, name: str) -> list[bytes]:
    """The last value of each level of a text column, in order.

    Different values are counted, then sorted in ranges; only a count for each range and the cuts reach the driver.
    """
    spark = docs.sparkSession
    counts = docs.groupBy(_sortable(docs, name).alias("value")).agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "value")
    ranges = materialize(ranges.withColumn("part", F.spark_partition_id()))
    starts, rows = [], 0
    for part, n in sorted(ranges.groupBy("part").agg(F.sum("n")).collect()):
        starts.append((part, rows))
        rows += n
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = ranges.join(F.broadcast(spark.createDataFrame(starts, "part INT, start LONG")), "part").withColumn("upto", upto)
    cuts = placed.where(f"upto * {1 << BITS} div {max(rows, 1)} > (upto - n) * {1 << BITS} div {max(rows, 1)}")
    return sorted(bytes(r["value"]) for r in cuts.select("value").collect())


def _levels(values: pa.Array, cuts: np.ndarray | list[bytes]) -> np.ndarray:
    """How many cuts lie below each value."""
    if isinstance(cuts, np.ndarray):
        return np.searchsorted(cuts, values.to_numpy(zero_copy_only=False), "left")
    different = values.dictionary_encode()
    levels = np.array([bisect_left(cuts, v) for v in different.dictionary.to_pylist()], np.int64)
    return levels[different.indices.to_numpy()]


def hilbert_shards(
    docs: DataFrame, shards: int = 16, dimensions: tuple[str, ...] = ("lang", "source", "n_chars")
) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``curve``, ``shard`` and ``slot`` for each row of ``docs``.

    Shards hold equally many rows, or one more; ``slot`` counts from 0 within
    the shard, along the curve.  ``size`` is the text's UTF-8 bytes and 1.  Null texts have no bytes, null
    metadata sorts first.  Repeated rows get slots of their own.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    numbers = docs.select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *(_sortable(docs, d).alias(f"d{i}") for i, d in enumerate(dimensions)),
    )
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    numeric = [d for d in dimensions if _is_number(docs, d)]
    found = docs.agg(*(F.percentile_approx(_sortable(docs, d), steps, 2000).alias(d) for d in numeric)).first() if numeric else ()
    cuts = dict(zip(numeric, (np.unique(c or []) for c in found), strict=True))
    cuts |= {d: _text_cuts(docs, d) for d in dimensions if d not in cuts}
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("text_crc32", pa.int64()), ("curve", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = np.column_stack([_levels(batch.column(f"d{i}"), cuts[d]) for i, d in enumerate(dimensions)])
            yield batches_of(schema, **{n: batch.column(n) for n in schema.names[:3]}, curve=hilbert_index(levels))

    placed = numbers.mapInArrow(run, "doc_id long, size long, text_crc32 long, curve long")
    ranked = with_row_index(placed, ["curve", "doc_id", "text_crc32"], "place")
    rows = ranked.count()
    place = F.col("place") - 1
    shard = F.expr(f"(place - 1) * {shards} div {max(rows, 1)}")
    begins = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (
        ranked.withColumn("shard", shard.cast("int")).withColumn("slot", place - begins)
        .select("doc_id", "size", "text_crc32", "curve", "shard", "slot")
    )


def write_hilbert_shards(
    docs: DataFrame, folder: str, shards: int = 16, dimensions: tuple[str, ...] = ("lang", "source", "n_chars")
) -> None:
    """Write ``docs`` to the new ``folder``, one subfolder per shard, rows in curve order.

    ``doc_id`` must be unique and not null here.  Readers that filter on a
    dimension skip files by their column statistics.
    """
    places = hilbert_shards(docs, shards, dimensions).select("doc_id", "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, "doc_id")
    rows.repartitionByRange(shards * 4, "shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(folder)
