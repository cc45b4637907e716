"""Samples of bounded size that all tasks together, not each of them, send to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drawn(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """The ``size`` rows with the smallest hashes of ``key``; all rows if there are fewer.

    An ordered limit alone takes ``size`` rows from every task.  So rows above a hash that about twice as many
    rows stay below are left out first.  The sample is the same however rows are spread over tasks.
    Where many rows repeat few keys, it can be smaller.
    """
    draw = F.xxhash64(key)
    count = rows.count()
    if count > 2 * size:
        rows = rows.where(draw < int((4 * size / count - 1) * (1 << 63)))
    return rows.orderBy(draw, key).limit(size)
