"""Nearest neighbours through learned partitions.

1. A sample of vectors gives a graph of nearest neighbours.  The graph is cut into
   parts of equal size that keep neighbours together.
2. A small softmax classifier learns which part a vector belongs to.
3. Every vector is stored in its most probable part.  A query looks into its
   most probable ones and ranks what it finds by exact distance.  How many it
   takes to find ``RECALL`` of the neighbours is measured on a fifth of the sample that the
   classifier does not learn from: few where vectors form clusters, most parts where
   they have no structure.
4. A query that finds fewer than ``k`` neighbours looks into twice as many parts, until it
   has them all or has seen every part.

The number of parts grows with the table, so that parts stay equally large and a query's work does
not grow where vectors form clusters.  Parts are dealt out in blocks of bounded size, and so are a
part's queries, so a part with a third of all vectors is searched by many tasks.  A block gives at
most ``k`` rows for each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.llm.samples import drawn
from offsetlens.llm.text_arrays import batches_of
from offsetlens.storage import materialize

#: Vectors that the partitions are learned from; each part needs some of them.
SAMPLE, SAMPLE_OF_PART = 6000, 40
#: Vectors that a part holds, as long as the sample allows so many parts.
PART = 3000
RECALL = 0.95
#: Stored vectors, and queries, that one task compares at a time.
BLOCK, QUERY_BLOCK = 20_000, 10_000


def neighbour_graph(x: np.ndarray, k: int = 10) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    norm = (x**2).sum(axis=1)
    out = np.empty((len(x), min(k, len(x) - 1)), np.int64)
    for i in range(0, len(x), 500):
        near = norm - 2 * x[i : i + 500] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = np.inf
        out[i : i + 500] = np.argpartition(near, out.shape[1] - 1, axis=1)[:, : out.shape[1]]
    return out


def balanced_partition(graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """A part for each node: equal sizes, few edges between parts.

    Parts grow one after the other, always by the node with most neighbours inside;
    then nodes move to where most of their neighbours are, as long as there is room.
    """
    n = len(graph)
    edges = [set(row) for row in graph.tolist()]
    for i, row in enumerate(graph.tolist()):
        for j in row:
            edges[j].add(i)
    part = np.full(n, -1)
    free = iter(range(n))
    for p in range(parts):
        room = (n * (p + 1)) // parts - (n * p) // parts
        inside, queue = np.zeros(n, int), []
        while room:
            node = heapq.heappop(queue)[1] if queue else next(free)
            if part[node] >= 0:
                continue
            part[node] = p
            room -= 1
            for j in edges[node]:
                if part[j] < 0:
                    inside[j] += 1
                    heapq.heappush(queue, (-inside[j] / len(edges[j]), j))
    sizes = np.bincount(part, minlength=parts)
    most = int(np.ceil(1.05 * n / parts))
    for _ in range(rounds):
        moved = 0
        for node in range(n):
            votes = np.bincount(part[list(edges[node])], minlength=parts) if edges[node] else sizes * 0
            votes[(sizes >= most) & (np.arange(parts) != part[node])] = 0
            best = int(votes.argmax())
            if votes[best] > votes[part[node]]:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
                moved += 1
        if moved < n // 200:
            break
    return part


def train_router(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier of ``x`` (with a constant last), by gradient steps with momentum."""
    x = np.column_stack([x, np.ones(len(x))])
    target = np.eye(parts)[part]
    weights, first, second = np.zeros((3, x.shape[1], parts))
    for step in range(1, steps + 1):
        score = x @ weights
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        slope = x.T @ (p - target) / len(x) + 1e-5 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights = weights - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def probes_needed(x: np.ndarray, graph: np.ndarray, weights: np.ndarray, recall: float = RECALL) -> int:
    """How many of their most probable parts the rows must search to find ``recall`` of their neighbours."""
    score = x @ weights[:-1] + weights[-1]
    rank = np.argsort(np.argsort(-score, axis=1, kind="stable"), axis=1)
    held_out = np.arange(0, len(x), 5)
    needed = rank[held_out[:, None], score.argmax(axis=1)[graph[held_out]]]
    found = np.cumsum(np.bincount(needed.ravel(), minlength=score.shape[1])) / needed.size
    return int(np.searchsorted(found, recall) + 1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _routed(vectors: DataFrame, weights: np.ndarray, scale: float, probes: int) -> DataFrame:
    """The ``probes`` most probable parts of each vector, in one row per part."""
    schema = pa.schema([("vec_id", pa.int64()), ("v", pa.list_(pa.float64())), ("parts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = (_matrix(batch.column("v")) / scale) @ weights[:-1] + weights[-1]
                best = np.argsort(-score, axis=1, kind="stable")[:, :probes]
                yield batches_of(schema, vec_id=batch.column("vec_id"), v=batch.column("v").cast(schema.field("v").type), parts=list(best.astype(np.int32)))

    routed = vectors.mapInArrow(run, "vec_id long, v array<double>, parts array<int>")
    return routed.select("vec_id", "v", F.explode("parts").alias("part"))


def _nearest_in_block(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and stored.num_rows:
            ids, at = np.unique(stored.column("vec_id").to_numpy(), return_index=True)
            x = _matrix(stored.column("v"))[at]
            for query, q in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("v")), strict=True):
                apart = x - q
                distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
                distance[ids == query] = np.inf
                near = np.flatnonzero(distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                near = near[np.isfinite(distance[near])]
                found.append((np.full(len(near), query), ids[near], distance[near]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.  Every query gets ``k``
    neighbours, or all candidates if there are fewer.  ``recall`` is the share of the true ones to aim
    for; with 1 every part is searched and the result is exact.
    All rows are candidates but those with the query's own ``vec_id``; ties go to smaller ids.
    Vectors that are null, zero, of another length than most, or that hold nulls or numbers that are
    not finite take no part, nor do rows without ``vec_id``.  Repeated rows count once.  Other columns are not read.
    """
    spark = vectors.sparkSession
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    valid = vectors.where("vec_id IS NOT NULL").where(fine).withColumn("v", v)
    length = valid.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    columns = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], columns)
    valid = valid.where(F.size("v") == length["length"])
    queries = valid.where(is_query).select("vec_id", "v").dropDuplicates(["vec_id"])
    valid = valid.select("vec_id", "v")

    sample = np.array(drawn(valid, SAMPLE, "vec_id").toPandas()["v"].tolist(), float)
    scale = float(np.sqrt((sample**2).sum(axis=1).mean()))
    parts = max(1, min(length["count"] // PART, len(sample) // SAMPLE_OF_PART))
    weights, probes = np.zeros((sample.shape[1] + 1, 1)), 1
    if parts > 1:
        x = sample / scale
        graph = neighbour_graph(x)
        part = balanced_partition(graph, parts)
        learned = np.arange(len(x)) % 5 != 0
        weights = train_router(x[learned], part[learned], parts)
        probes = parts if recall >= 1 else min(parts, probes_needed(x, graph, weights, recall))

    stored = _routed(valid, weights, scale, 1)
    found = None
    while True:
        nearest = materialize(_nearest(_routed(queries, weights, scale, probes), stored, k))
        complete = nearest.groupBy("query_id").agg(F.count("*").alias("found")).where(F.col("found") >= k)
        if probes >= parts:
            return nearest if found is None else found.unionByName(nearest)
        kept = nearest.join(complete, "query_id", "left_semi")
        found = kept if found is None else found.unionByName(kept)
        queries = materialize(queries.join(complete.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"))
        if queries.isEmpty():
            return found
        probes = min(parts, 2 * probes)


def _nearest(asked: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the ``stored`` vectors in the parts that each query is ``asked`` in."""
    sizes = stored.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    asking = asked.groupBy("part").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks"))
    both = sizes.join(asking, "part").collect()  # one row per part
    blocks = F.broadcast(asked.sparkSession.createDataFrame(both, "part int, blocks int, query_blocks int"))

    def dealt(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (
            rows.join(blocks, "part")
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_count)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)))
            .select("part", "block", "query_block", "vec_id", "v")
        )

    keys = ("part", "block", "query_block")
    found = (
        dealt(asked, "query_block", "query_blocks", "block", "blocks").groupBy(*keys)
        .cogroup(dealt(stored, "block", "blocks", "query_block", "query_blocks").groupBy(*keys))
        .applyInArrow(_nearest_in_block(k), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
