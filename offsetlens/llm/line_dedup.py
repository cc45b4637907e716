"""Lines that many documents share, removed everywhere but in one document.

Lines are exploded and known by a hash of their normalised form.  The documents of each hash are counted
(combined before the shuffle, so that a line that a third of
all documents hold is no burden for one task), and a line over the limit
stays only in the largest ``doc_id`` holding it.  Each document then gets the
hashes it must give up, and its other lines are joined again by position.
Texts move at most once, for that last join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offsetlens.llm.columns import free_name

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


def without_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, counts: bool = True
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    A line is repeated when its key has at least ``min_length`` characters and
    at least ``min_documents`` documents hold it.  A null or empty text is one empty
    line and comes back as an empty text.  Rows that repeat a ``doc_id`` count as
    one document.  Rows without ``doc_id`` keep all their lines and do not
    count.  Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced,
    all others are kept; without ``counts`` neither is added and all are kept.
    """
    keys = F.array_distinct(
        F.transform(
            F.filter(F.transform(_lines("text"), _key), lambda k: F.length(k) >= min_length),
            lambda k: F.struct(F.xxhash64(k).alias("h"), F.xxhash64(F.lit(1), k).alias("g")),
        )
    )
    held = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(keys).alias("k")).select("doc_id", "k.h", "k.g")
    repeated = (
        held.distinct()
        .groupBy("h", "g")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h", "g", "keeper")
    )
    given_up = free_name(docs, "given_up")
    losses = (
        held.join(repeated, ["h", "g"])
        .where("doc_id < keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("h").alias(given_up))
    )
    # A line's key is looked up only in documents that lose something.
    kept = F.when(F.col(given_up).isNull(), _lines("text")).otherwise(
        F.filter(
            _lines("text"),
            lambda x: (F.length(_key(x)) < min_length) | ~F.array_contains(F.col(given_up), F.xxhash64(_key(x))),
        )
    )
    kept_lines = free_name(docs, "kept_lines")
    shorter = docs.join(losses, "doc_id", "left").withColumn(kept_lines, kept)
    columns = list(docs.columns)
    if counts:
        shorter = shorter.withColumn("n_lines", F.size(_lines("text")).cast("long"))
        shorter = shorter.withColumn("n_dropped", F.col("n_lines") - F.size(kept_lines))
        columns += [c for c in ("n_lines", "n_dropped") if c not in columns]
    return shorter.withColumn("text", F.array_join(kept_lines, "\n")).select(*columns)
