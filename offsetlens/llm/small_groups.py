"""Rows that share a key, in groups small enough for one task to compare all their members.

Similarity joins put rows that may be alike under equal keys.  A key that too many rows share
would make one slow task, so such groups are dealt anew by finer keys until all of them are small.
No group is cut: finer keys must bring every pair together that the coarser one did.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.storage import materialize


def in_small_groups(
    rows: DataFrame, keys: list[str], crowded: Column, refine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``rows`` that share all ``keys`` with others, each group in one partition and in a row there.

    Where ``crowded`` holds, which may look at the number of ``members``, ``refine`` gives the rows
    finer keys, in the same columns.
    """
    found = []
    while True:
        shared = materialize(
            rows.withColumn("members", F.count("*").over(Window.partitionBy(*keys))).where("members > 1")
        )
        found.append(shared.where(~crowded).drop("members"))
        rest = shared.where(crowded).drop("members")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found).repartition(*keys).sortWithinPartitions(*keys)
        rows = refine(rest)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of a partition in tables of whole groups, with the places where groups begin, and the end."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        new = np.zeros(max(table.num_rows - 1, 0), bool)
        for key in keys:
            values = table.column(key)
            new |= pc.not_equal(values[1:], values[:-1]).to_numpy()
        begins = np.flatnonzero(new) + 1
        if len(begins):
            yield table.slice(0, begins[-1]), np.append(0, begins)
            table = table.slice(begins[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])
