"""Toxicity scores by weak supervision.

1. Insults are looked up among word beginnings, so that inflected and compound
   forms count too.  The lexicon is gathered from labelled training documents: beginnings
   that occur in toxic ones and hardly ever in clean ones.  A beginning that clean texts
   hold by chance, but hardly ever several times, counts only where it repeats.
2. The lexicon is dealt into several voters; further voters look at patterns
   (several different insults, insults in a large share of the words).
3. A generative label model estimates, from how the voters agree over all
   documents and without looking at labels, how often each votes in toxic and in clean documents, and
   how voters depend on each other; dependent voters share their weight.
4. A linear classifier learns the model's posterior labels and gives the score.

Texts are read once for scoring.  What reaches the driver is bounded: the
lexicon, one count for each combination of votes, and a training sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.llm import logistic
from offsetlens.llm.samples import drawn
from offsetlens.llm.text_arrays import LOWER, batches_of, runs, span_hashes, spans
from offsetlens.storage import materialize

#: At most this many labelled documents give the lexicon, and as many fit the classifier.
TRAINING_ROWS = 30_000
#: Most common beginnings of words in toxic documents that are looked at, and the size of the lexicon.
CANDIDATES, LEXICON = 100_000, 2_000
LEXICON_VOTERS = 8
VOTERS = LEXICON_VOTERS + 2
_BEGINNINGS = (4, 5, 6, 8)
#: A beginning gives one term for each of these numbers that its occurrences in a text reach;
#: the terms' hashes differ in the last two bits.
_REPEATS = (1, 2, 3, 4)

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _terms(
    data: np.ndarray, offsets: np.ndarray, likely: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different terms of each text: their hashes, texts and occurrences; and the words of each text.

    A term is a beginning of words that occurs at least so many times in the text.
    ``likely``: only beginnings whose top 20 bits are marked here.
    """
    starts, ends, first = spans(_LETTER[data], offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    lower = LOWER[data]
    values, texts = [], []
    for n in _BEGINNINGS:
        long = ends - starts >= n
        found, within = span_hashes(lower, starts[long], starts[long] + n), text[long]
        if likely is not None:
            maybe = likely[found >> np.uint64(44)]
            found, within = found[maybe], within[maybe]
        values.append(found)
        texts.append(within)
    beginnings, texts = np.concatenate(values).view(np.int64), np.concatenate(texts)
    order = np.lexsort((texts, beginnings))
    beginnings, texts = beginnings[order], texts[order]
    new = np.ones(len(order), bool)
    new[1:] = (beginnings[1:] != beginnings[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(order)))
    reached = [(at[times >= n], times[times >= n], n) for n in _REPEATS]
    return (
        np.concatenate([beginnings[i] ^ (n - 1) for i, _, n in reached]),
        np.concatenate([texts[i] for i, _, _ in reached]),
        np.concatenate([t for _, t, _ in reached]),
        np.diff(first),
    )


def _document_counts(training: DataFrame, among: np.ndarray | None) -> DataFrame:
    """In how many texts each term occurs; ``among``: only these terms, sorted."""
    schema = pa.schema([("term", pa.int64()), ("texts", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in runs(batches):
            terms = _terms(data, offsets)[0]
            if among is not None:
                terms = terms[among[np.minimum(np.searchsorted(among, terms), len(among) - 1)] == terms]
            found, n = np.unique(terms, return_counts=True)
            yield batches_of(schema, term=found, texts=n)

    return training.select("text").mapInArrow(run, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))


def gather_lexicon(training: DataFrame) -> np.ndarray:
    """Word beginnings of toxic documents that clean ones lack; ``training`` has ``text`` and ``toxic``.

    Copies of a text count once, so that no single copied text can fill the lexicon.
    """
    training = materialize(training.dropDuplicates(["text"]).select("text", "toxic"))
    sizes = dict(training.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, np.int64)
    least = max(3, toxic // 200)
    common = _document_counts(training.where("toxic = 1"), None).where(F.col("texts") >= least)
    common = common.orderBy(F.desc("texts"), "term").limit(CANDIDATES).toPandas()
    if common.empty:
        return np.zeros(0, np.int64)
    among = np.sort(common["term"].to_numpy(np.int64))
    other = _document_counts(training.where("toxic = 0"), among).toPandas()
    both = common.merge(other, on="term", how="left", suffixes=("", "_clean")).fillna(0)
    rate, clean_rate = both["texts"] / toxic, (both["texts_clean"] + 0.5) / clean
    telling = both[(rate > 20 * clean_rate) & (both["texts_clean"] <= 0.1 * both["texts"])]
    return np.sort(telling["term"].to_numpy(np.int64)[:LEXICON])


def _votes(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Per row: what the voters saw (``x``), and their votes as bits of a number."""
    schema = pa.schema([("doc_id", pa.int64()), ("votes", pa.int32()), ("x", pa.list_(pa.float64()))])
    likely = np.zeros(1 << 20, bool)
    likely[lexicon.view(np.uint64) >> np.uint64(44)] = True
    insult = np.unique(lexicon >> 2, return_inverse=True)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in runs(batches):
            terms, texts, times, n_words = _terms(data, offsets, likely)
            at = np.searchsorted(lexicon, terms)
            hit = lexicon[np.minimum(at, len(lexicon) - 1)] == terms if len(lexicon) else np.zeros(0, bool)
            at, texts, times = at[hit], texts[hit], times[hit]
            by_voter = np.zeros((rows.num_rows, LEXICON_VOTERS))
            np.add.at(by_voter, (texts, at % LEXICON_VOTERS), 1)
            # The terms of one beginning are one insult, and its occurrences count once.
            once = np.unique(texts * (len(lexicon) + 1) + insult[at], return_index=True)[1]
            hits = np.bincount(texts[once], times[once], rows.num_rows)
            different = np.bincount(texts[once], minlength=rows.num_rows)
            share = hits / np.maximum(n_words, 1)
            votes = np.column_stack([by_voter > 0, different >= 3, share >= 0.01])
            x = np.column_stack([by_voter > 0, np.log1p(different), np.log1p(hits), np.sqrt(share)])
            yield batches_of(
                schema,
                doc_id=rows.column("doc_id").cast(pa.int64()),
                votes=votes @ (1 << np.arange(VOTERS)),
                x=list(x.astype(float)),
            )

    return materialize(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, votes int, x array<double>"))


FEATURES = LEXICON_VOTERS + 3


def label_model(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability of toxicity for each combination of votes (rows of 0 and 1) seen ``counts`` times.

    Two hidden classes, toxic and clean, each with a rate of votes per voter, fitted
    by expectation maximisation from the assumption that voters are right more often
    than not.  Correlations of voters within the classes are measured on the way, and a
    voter that repeats others has its evidence divided by their effective number.
    """
    votes, counts = votes.astype(float), counts.astype(float)
    share, rates, weight = 0.1, np.array([[0.005], [0.5]]).repeat(votes.shape[1], axis=1), np.ones(votes.shape[1])
    posterior = np.full(len(votes), share)
    for _ in range(steps):
        evidence = votes * np.log(rates[1] / rates[0]) + (1 - votes) * np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(share / (1 - share)) + evidence @ weight
        previous, posterior = posterior, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        dependence = np.zeros((votes.shape[1],) * 2)
        for c, p in enumerate((1 - posterior, posterior)):
            mass = counts * p
            rates[c] = (mass @ votes + 0.01) / (mass.sum() + 1)
            around = votes - rates[c]
            covariance = (around * mass[:, None]).T @ around / (mass.sum() + 1e-9)
            deviation = np.sqrt(np.diag(covariance)) + 1e-6
            dependence = np.maximum(dependence, np.abs(covariance / np.outer(deviation, deviation)))
        np.fill_diagonal(dependence, 0)
        weight = 1 / (1 + np.where(dependence > 0.1, dependence, 0).sum(axis=1))
        rates = np.clip(rates, 1e-4, 1 - 1e-4)
        rates[1] = np.maximum(rates[1], rates[0])
        share = float(np.clip((counts * posterior).sum() / counts.sum(), 1e-3, 0.5))
        if np.abs(posterior - previous).max() < 1e-6:
            break
    return posterior


def toxicity_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for each row of ``docs``.

    ``training`` has ``doc_id`` and ``toxic`` (1, 0, or null for unknown) of the
    documents whose labels may be learned from; up to ``TRAINING_ROWS`` of them, chosen by
    a hash of ``doc_id``, are used.  Null, empty and blank texts get the score of
    a text without insults.  Without toxic or clean training documents all scores are equal.
    Repeated rows get equal scores; other columns are not read.
    """
    known = training.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = drawn(known, TRAINING_ROWS)
    lexicon = gather_lexicon(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    seen = _votes(docs, lexicon)

    combinations = seen.groupBy("votes").agg(F.count("*").alias("n")).toPandas()
    bits = (combinations["votes"].to_numpy()[:, None] >> np.arange(VOTERS)) & 1
    if len(combinations):
        combinations["posterior"] = label_model(bits, combinations["n"].to_numpy())
    posterior = dict(zip(combinations["votes"], combinations.get("posterior", pd.Series(dtype=float)), strict=True))
    sample = drawn(seen, TRAINING_ROWS).select("votes", "x").toPandas()
    model = logistic.fit(
        np.array(sample["x"].tolist(), float).reshape(len(sample), FEATURES),
        sample["votes"].map(posterior).to_numpy(float),
    )
    return seen.select("doc_id", logistic.sigmoid(model.logit("x")).alias("score"))
