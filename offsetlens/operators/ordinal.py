"""Dense row numbers 1..n in a global order, without moving all rows to one task.

``row_number()`` over an unpartitioned window sends every row to a single
task.  Instead the rows are range-partitioned on the order key and sorted
inside each partition; each row gets its position within its partition, and
each partition the number of rows in all partitions before it.  The numbered
table is checkpointed (to the session's reliable checkpoint folder) before the
per-partition counts are taken, so both uses see the same partitioning even if
executors are lost and tasks rerun.

Only one number per partition reaches the driver, never rows.  The result
equals ``row_number()`` over the full order whatever the partition count,
since rows are unique in the order key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offsetlens.storage import checkpoint_root, materialize

_POSITION_BITS = 33


def with_row_index(
    df: DataFrame, order_by: list[str], name: str = "rowIndex", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` (ascending, unique)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order_by]
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS),
        )
    )
    numbered = materialize(numbered)
    counts = sorted(
        (r["_part"], r["_n"])
        for r in numbered.groupBy("_part").agg(F.count("*").alias("_n")).collect()
    )
    starts, running = [], 0
    for part, count in counts:
        starts.append((part, running))
        running += count
    offsets = spark.createDataFrame(starts, "_part INT, _start BIGINT")
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_start") + F.col("_local") + 1).alias(name)
    )


def zip_by_position(rows: DataFrame, is_left: Column, order_by: list[str]) -> DataFrame:
    """Pair the k-th row where ``is_left`` holds with the k-th other row; the longer side's tail is dropped.

    Gives ``position`` from 1 and the rows as structs ``left`` and ``right``.  Both sides are numbered
    together, left rows first, so ``rows`` is computed once.
    """
    sided = rows.withColumn("_right", ~is_left)
    numbered = with_row_index(sided, ["_right", *order_by], "_index")
    lefts = numbered.where("NOT _right").count()
    row = F.struct(*rows.columns)
    return (
        numbered.groupBy((F.col("_index") - F.when(F.col("_right"), lefts).otherwise(0)).alias("position"))
        .agg(F.max(F.when(~F.col("_right"), row)).alias("left"), F.max(F.when(F.col("_right"), row)).alias("right"))
        .where("left IS NOT NULL AND right IS NOT NULL")
    )
