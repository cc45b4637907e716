"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each of them.

The documents of a source are leaves in order of ``doc_id``.  Every ``FAN`` consecutive nodes have
one parent, whose digest is that of theirs end to end, until one node is left, the source's
subroot.  The subroots, in order of source, lead to the root in the same way.

Digests pass through the trees by time-forward processing.  A node's label is its tree and
position, and what one node sends to another is addressed to its label.  Spark's sorted shuffle is the
external priority queue that delivers it: on the way up the digests of children to their parents,
level by level, and in the reversed sweep the proof above each node down to its children.
A group of messages is never larger than ``FAN``, however many documents a source has, and
texts are not shuffled, only their digests.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.operators.ordinal import with_row_index
from offsetlens.storage import materialize

FAN = 16
HEX = 64


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of strings end to end."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """The digest of a document: each value with its length in bytes before it, ``-`` for null."""
    values = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    return digest(
        *(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(
        proof, leaf,
        lambda node, step: digest(
            F.substring(step["siblings"], F.lit(1), HEX * step["slot"]),
            node,
            F.substring(step["siblings"], HEX * step["slot"] + 1, F.lit(HEX * FAN)),
        ),
    )


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``position`` within their tree, from 0, and its ``width``.

    Rows are dealt out by ranges, so a large tree spreads over many parts.  Each part counts its
    own rows, and a tree's counts before it, one number per part, are added.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        leaves.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id())
    )
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    counts = counts.select(
        "tree", "part",
        F.sum("rows").over(tree).alias("width"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (
        ranged.withColumn("within", within).join(counts, ["tree", "part"])
        .withColumn("position", F.col("before") + F.col("within") - 1)
        .drop("part", "within", "before")
    )


def _parents(width: int) -> int:
    return math.ceil(width / FAN)


def _with_proofs(nodes: DataFrame, widest: int, of_last_nodes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with ``subroot``, ``root`` and ``proof``, the steps from the node to the root.

    Nodes have ``tree``, ``width`` (of their level in the tree), ``position`` and ``digest``, and other
    columns that stay.  ``widest`` is the greatest width.  ``of_last_nodes`` gives the same for trees of which
    one node is left.
    """
    if widest <= 1:
        return of_last_nodes(nodes)
    slot = (F.col("position") % FAN).cast("int").alias("slot")
    runs = materialize(
        nodes.groupBy("tree", "width", F.floor(F.col("position") / FAN).alias("run")).agg(
            F.sort_array(F.collect_list(F.struct(slot, *nodes.columns))).alias("nodes")
        )
    )
    single = F.col("width") == 1
    digests = F.array_join("nodes.digest", "")
    parents = runs.select(
        "tree", F.ceil(F.col("width") / FAN).alias("width"), F.col("run").alias("position"),
        F.when(single, digests).otherwise(digest(digests)).alias("digest"),
    )
    above = _with_proofs(parents, math.ceil(widest / FAN), of_last_nodes).select(
        "tree", F.col("position").alias("run"), "subroot", "root", "proof"
    )
    siblings = F.concat(
        F.substring("digests", F.lit(1), HEX * F.col("node.slot")),
        F.substring("digests", HEX * F.col("node.slot") + HEX + 1, F.lit(HEX * FAN)),
    )
    step = F.array(F.struct("node.slot", siblings.alias("siblings")))
    return (
        runs.withColumn("digests", digests).join(above, ["tree", "run"])
        .select("width", "digests", "subroot", "root", "proof", F.explode("nodes").alias("node"))
        .select(
            *(F.col(f"node.{c}") for c in nodes.columns), "subroot", "root",
            F.when(single, F.col("proof")).otherwise(F.concat(step, "proof")).alias("proof"),
        )
    )


def _of_root(nodes: DataFrame) -> DataFrame:
    nothing = F.expr("cast(array() AS array<struct<slot: int, siblings: string>>)")
    return nodes.select("*", F.col("digest").alias("root"), F.lit(None).alias("subroot"), nothing.alias("proof"))


def _of_subroots(nodes: DataFrame) -> DataFrame:
    """The last nodes of all sources are the leaves of one more tree."""
    numbered = materialize(with_row_index(nodes.select("tree", "digest"), ["tree"], "number"))
    count = numbered.count()
    leaves = numbered.select(
        F.lit("").alias("tree"), F.lit(count).cast("long").alias("width"), (F.col("number") - 1).alias("position"),
        "digest", F.col("tree").alias("source_tree"),
    )
    above = _with_proofs(leaves, count, _of_root).select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"
    )
    return nodes.join(above, "tree")


def document_manifest(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of ``docs``.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; each may be null, and a missing
    source is a source of its own, the first.  ``proof`` lists, from the leaf up, the digests of
    the others in its group, end to end, and the node's ``slot`` among them; ``folded_root`` turns it into
    the root again.  Rows that repeat a ``doc_id`` are leaves of their own, in order of their
    digests.  Columns named in ``also`` are passed on, with types that can be sorted; all others are ignored.
    """
    own = {"tree", "doc_id", "source", "digest", "width", "position", "subroot", "root", "proof"}
    if clash := own & {c.lower() for c in also}:
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", "source",
        leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))).alias("digest"), *also,
    )
    placed = materialize(_placed(leaves, ["doc_id", "digest"]))
    widest = placed.agg(F.max("width")).first()[0] or 0
    return _with_proofs(placed, widest, _of_subroots).select(
        "doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", "proof", *also
    )


def verified_documents(docs: DataFrame, received_text: str) -> DataFrame:
    """Whether each document still leads to the root with the text that was received of it.

    ``received_text`` names a column of ``docs``.  Gives ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all digests of the proof), ``folded_root`` (from the received text) and
    ``verified``.  Nulls and repeated rows are treated as in ``document_manifest``.
    """
    received = leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", received_text)))
    given = docs.select("doc_id", "source", "lang", "n_chars", "text", received.alias("received_leaf"))
    return (
        document_manifest(given, ("received_leaf",))
        .withColumn("folded_root", folded_root(F.col("received_leaf"), F.col("proof")))
        .select(
            "doc_id", "leaf", "subroot", "root", digest(F.array_join("proof.siblings", "")).alias("proof_sha256"),
            "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
