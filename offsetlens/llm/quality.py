"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes.

A logistic classifier on layout statistics (symbols, capitals, repeated words, table
bars) gives each document's own evidence.  Sites are judged by all their
documents: the mean evidence of a host is shrunk toward the global mean, and
that of a section of a host toward its host.  How strongly is estimated from
how much hosts, and sections, really differ, so a site with few documents has
hardly any say.  A document's odds are then its own odds, moved by how its
section's odds differ from the global ones.

Texts are read once.  Everything after that works on a few numbers per
document; site figures are sums, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offsetlens.llm import logistic
from offsetlens.llm.samples import drawn
from offsetlens.llm.text_arrays import SPACE, batches_of, runs, words
from offsetlens.storage import materialize

#: At most this many labelled documents are used to fit the classifier.
TRAINING_ROWS = 20_000

_KINDS = np.zeros((5, 256), bool)
_KINDS[0, 65:91] = True  # capitals
_KINDS[1, 97:123] = _KINDS[1, 128:] = True  # other letters
_KINDS[2, 48:58] = True  # digits
_KINDS[3, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True  # symbols
_KINDS[3, [ord(c) for c in ".,'-"]] = False
_KINDS[4, ord("|")] = True


def layout_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: shares of kinds of bytes and of repeated words, and word length."""

    def per_text(values: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return np.diff(total[bounds]).astype(float)

    hashes, first = words(data, offsets)
    n_words = np.maximum(np.diff(first), 1)
    written = np.maximum(per_text(~SPACE[data]), 1)
    upper, lower, digits, symbols, bars = (per_text(k[data]) for k in _KINDS)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][first[:-1] < len(same)]] = False
    shares = [
        upper / np.maximum(upper + lower, 1), digits / written, symbols / written,
        bars / n_words, per_text(same, first) / n_words,
    ]
    length = np.log(written / n_words)
    return np.column_stack([*shares, *map(np.sqrt, shares), length, length**2, np.log(n_words)])


FEATURES = 13


def _statistics(docs: DataFrame, site: tuple[str, str]) -> DataFrame:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("host", pa.string()), ("section", pa.string()), ("x", pa.list_(pa.float64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in runs(batches):
            yield batches_of(
                schema,
                doc_id=rows.column("doc_id").cast(pa.int64()),
                host=rows.column("host").cast(pa.string()),
                section=rows.column("section").cast(pa.string()),
                x=list(layout_statistics(data, offsets)),
            )

    narrow = docs.select(
        "doc_id", "text", *(F.col(c).cast("string").alias(n) for c, n in zip(site, ("host", "section"), strict=True))
    )
    return materialize(narrow.mapInArrow(run, "doc_id long, host string, section string, x array<double>"))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrinkage(groups: DataFrame, mean: str) -> float:
    """How many documents the prior counts for, from how much group means differ beyond chance."""
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * (F.col("p") / F.col("n") - F.col(mean)) ** 2).alias("between"),
        F.sum(F.col("pp") - F.col("p") * F.col("p") / F.col("n")).alias("within"),
        F.avg(F.col(mean) * (1 - F.col(mean))).alias("even"),
    ).first()
    if not row["n"] or row["n"] <= row["groups"]:
        return 1e9
    noise = row["within"] / (row["n"] - row["groups"])
    variance = (row["between"] - row["groups"] * noise) / row["n"]
    return min(1e9, max(1.0, row["even"] / variance - 1)) if variance > 0 else 1e9


def quality_scores(
    docs: DataFrame, labels: DataFrame, site: tuple[str, str] = ("source", "lang"), threshold: float = 0.5
) -> DataFrame:
    """``doc_id``, ``text_score``, ``site_score``, ``score`` and ``kept`` for each row of ``docs``.

    ``labels`` gives ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown); up to
    ``TRAINING_ROWS`` of them, chosen by a hash of ``doc_id``, fit the classifier.
    ``site`` names the columns of host and section; null is a host or section of its own.  Null, empty and
    blank texts are judged by their statistics, all zero.  Without labels every
    score is 0.5.  Repeated rows are judged alike, each for itself.
    """
    stats = _statistics(docs, site)
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = drawn(known.join(stats.select("doc_id", "x"), "doc_id"), TRAINING_ROWS)
    rows = sample.select("x", "quality").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), FEATURES)
    model = logistic.fit(x, rows["quality"].to_numpy(float))

    scored = stats.select(
        "doc_id", F.coalesce("host", F.lit("\0")).alias("host"), F.coalesce("section", F.lit("\0")).alias("section"),
        logistic.sigmoid(model.logit("x")).alias("text_score"),
    )
    p = F.col("text_score")
    sections = materialize(
        scored.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(p).alias("p"), F.sum(p * p).alias("pp"))
    )
    total = sections.agg(F.sum("p") / F.sum("n")).first()[0]
    overall = F.lit(min(1 - 1e-6, max(1e-6, total if total is not None else 0.5)))
    hosts = sections.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "p", "pp"))).withColumn("mean", overall)
    weight = _shrinkage(hosts, "mean")
    hosts = hosts.select("host", ((F.col("p") + weight * overall) / (F.col("n") + weight)).alias("host_score"))
    sections = sections.join(hosts, "host")
    weight = _shrinkage(sections, "host_score")
    sections = sections.select(
        "host", "section", ((F.col("p") + weight * F.col("host_score")) / (F.col("n") + weight)).alias("site_score")
    )
    odds = _logit(p) + _logit(F.col("site_score")) - _logit(overall)
    return (
        scored.join(sections, ["host", "section"])
        .select("doc_id", "text_score", "site_score", logistic.sigmoid(odds).alias("score"))
        .withColumn("kept", F.col("score") >= threshold)
    )


def good_documents(
    docs: DataFrame, labels: DataFrame, site: tuple[str, str] = ("source", "lang"), threshold: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` of good quality; a repeated ``doc_id`` is as good as its best row."""
    scores = quality_scores(docs, labels, site, threshold)
    rejected = scores.groupBy("doc_id").agg(F.max("kept").alias("good")).where("NOT good").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")
