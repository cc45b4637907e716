"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from offsetlens.llm import decontamination, line_dedup, near_duplicates, neighbours, piece_sampling
from offsetlens.llm import quality, samples, sharding, token_counts, token_files, toxicity
from pyspark.sql import functions as F

COLUMNS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, bands STRING, given_up INT"
FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER = os.path.join(FOLDER, "byte_bpe_50k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared lines, odd characters, a very long one, nulls."""
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = "A line that several documents share"
    texts: list[str | None] = [None, "", " \t\n", "one", "one", "a\n\n\nb  \n c ", "it's 12 ▁ x  y　 z <|endoftext|> \U0001f600"]
    for i in range(12):
        words = random.choices(vocabulary, k=120)
        texts += [" ".join(words), " ".join(words).upper() if i % 3 else " ".join(words)]
        words[60] = "changed"
        texts.append(f"{' '.join(words)}\n{shared}\n  {shared.upper()} \n")
    return [*texts, " ".join(random.choices(vocabulary, k=60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, empty):
    sets = [_shingles(t, 2) for t in _texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, 2).collect()}
    assert got.pop(None)["kept"]
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)
    }
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.without_near_duplicates(docs.union(docs), 2).count() == 2 * (len(set(root)) + 1)


def test_crowded_buckets_of_several_groups_lose_no_link(spark, monkeypatch):
    """Variants of one made-up text, some too far from most others, in more than one block of a bucket."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    random.seed(9)
    texts = []
    for i in range(70):
        words = [f"w{j}" for j in range(80)]
        for j in random.sample(range(80), 2 if i % 3 else 7):
            words[j] = f"v{i}"
        texts.append(" ".join(words))
    sets = [_shingles(t, 2) for t in texts]
    near = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min(root[j] for j in row) for row in near]
    assert len(set(root)) > 1
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    got = near_duplicates.near_duplicate_groups(table, 2)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(root))


def test_repeated_lines_stay_in_the_last_document_only(docs, empty):
    holders = defaultdict(set)
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, t in enumerate(_texts()):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(docs).collect()}
    for i, t in enumerate(_texts()):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i]["text"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines) - len(kept))
    assert line_dedup.without_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("block", [10, 3_000_000])
def test_items_are_found_wherever_most_of_them_is_contained(spark, docs, empty, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", block)
    long = _texts()[-1].split(" ")
    items = [(0, " ".join(long[5000:5040])), (1, " ".join([*long[100:130], "x", "y"])), (2, " ".join(f"n{i}" for i in range(30))), (3, " ".join(long[7:9]).upper()), (4, None), (5, "b c"), (6, "12")]
    table = spark.createDataFrame(items, "item_id LONG, text STRING")
    want = {
        (i, k) for i, t in enumerate(_texts()) for k, q in items
        for size in [min(5, len((q or "").split()))]
        if q and len(_shingles(t, size) & _shingles(q, size)) >= 0.8 * len(_shingles(q, size))
    }
    assert {(len(_texts()) - 1, 0), (len(_texts()) - 1, 1), (len(_texts()) - 1, 3), (5, 5), (6, 6)} <= want
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, table).collect()} == want
    assert decontamination.without_contained_items(docs, table).count() == docs.count() - len({i for i, _ in want})
    assert decontamination.contained_items(empty, table).count() == 0
    assert decontamination.without_contained_items(docs, table.limit(0)).count() == docs.count()


def test_token_counts_and_files_equal_the_tokenizer(spark, docs, empty, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in _texts()]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(docs, TOKENIZER).collect()}
    assert [got[i] for i in range(len(want))] == [len(w) for w in want]
    token_files.write_token_files(docs.where("doc_id IS NOT NULL"), str(tmp_path / "a"), TOKENIZER, end_id=2)
    rows = {r["doc_id"]: r for r in token_files.read_token_files(spark, str(tmp_path / "a"), with_ids=True).collect()}
    start = 0
    for i, ids in enumerate(want):
        ids = [*ids, 2]
        assert rows[i]["ids"] == ids and rows[i]["start"] == start
        assert rows[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "b"), TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_single_documents_are_read_through_the_index(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 500)  # several blocks a part
    tokenizer, texts, folder = Tokenizer.from_file(TOKENIZER), _texts(), str(tmp_path / "files")
    repeated = docs.where("doc_id IS NOT NULL").unionByName(docs.where("doc_id = 9"))
    token_files.write_token_files(repeated, folder, TOKENIZER, end_id=2)
    assert spark.read.parquet(f"{folder}/blocks").count() > 8
    found = token_files.read_documents(spark, folder, [0, 9, 20, len(texts) - 1, 10**9])
    want = [(i, [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]) for i in (0, 9, 9, 20, len(texts) - 1)]
    assert sorted((r["doc_id"], r["ids"]) for r in found.collect()) == want
    assert "PushedFilters: [Or" in found._jdf.queryExecution().toString()
    assert token_files.read_documents(spark, folder, []).count() == 0


def test_sampled_pieces_are_reproducible_and_lossless(docs, empty):
    encode = lambda d, seed=0: {r["doc_id"]: r["pieces"] for r in piece_sampling.with_sampled_pieces(d, PIECES, seed).collect()}
    pieces = encode(docs)
    assert pieces == encode(docs.repartition(5))
    assert pieces != encode(docs, seed=1)
    decoded = piece_sampling.with_decoded_text(piece_sampling.with_sampled_pieces(docs, PIECES), PIECES)
    assert {r["doc_id"]: r["decoded"] for r in decoded.collect() if r["doc_id"] is not None} == {i: t or "" for i, t in enumerate(_texts())}
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert model.decode(pieces[8]) == _texts()[8]
    assert encode(empty) == {}


def test_segmentations_are_drawn_with_the_weight_of_their_path():
    lattice = piece_sampling.PieceLattice(PIECES, 0.3)
    data = np.frombuffer(b"then", np.uint8)
    ids, bounds = lattice.sample(np.tile(data, 20_000), np.arange(20_001) * 4, np.arange(20_000), 0)
    drawn = defaultdict(int)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        drawn[tuple(ids[a:b])] += 1
    place = {t: i for i, t in enumerate(lattice.bytes_of) if len(t) and i > 258}

    def paths(text: bytes):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            if text[:n] in place:
                for rest, w in paths(text[n:]):
                    yield (place[text[:n]], *rest), w * np.exp(lattice.weight[place[text[:n]]])

    weights = dict(paths(b" then"))
    total = sum(weights.values())
    for path, weight in weights.items():
        assert abs(drawn[path] / 20_000 - weight / total) < 0.02


def test_shards_are_even_and_follow_the_hilbert_curve(docs, empty, tmp_path):
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    walk = grid[np.argsort(sharding.hilbert_index(grid, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
    rows = sharding.hilbert_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.hilbert_shards(empty, 4).count() == 0
    known = docs.where("doc_id IS NOT NULL")
    sharding.write_hilbert_shards(known, str(tmp_path / "s"), 4)
    assert docs.sparkSession.read.parquet(str(tmp_path / "s")).count() == known.count()


def test_sources_with_a_common_beginning_get_shards_of_their_own(spark):
    sources = [None, "", *(f"https://www.example.org/{i}" for i in range(14))]
    rows = [(i, "text", "en", sources[i % 16], 4) for i in range(320)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    shards = defaultdict(set)
    for r in sharding.hilbert_shards(docs, 16).collect():
        shards[r["shard"]].add(sources[r["doc_id"] % 16])
    assert len(shards) == 16 and all(len(s) == 1 for s in shards.values())


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    x[500:600] = x[500]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0])]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id LONG, embedding ARRAY<DOUBLE>")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    found = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        found += len(set(np.lexsort((np.arange(3000), distance))[:10]) & set(got[q]))
    assert set(got) == set(range(0, 3000, 100)) and found >= 0.9 * 300
    assert got[500] == list(range(501, 511))
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("recall", [0.5, 1])
def test_every_query_gets_all_its_neighbours(spark, monkeypatch, recall):
    """Most vectors are equal, and a few queries lie apart, in parts that hold almost nothing else."""
    monkeypatch.setattr(neighbours, "PART", 300)
    rng = np.random.default_rng(8)
    x = np.concatenate([np.ones((2994, 8)), 50 * rng.normal(size=(6, 8))])
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(x.tolist())], "vec_id INT, embedding ARRAY<DOUBLE>, v STRING, part INT")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") >= 2990, recall=recall).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"]))
    assert set(got) == set(range(2990, 3000))
    for q, found in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        nearest = np.lexsort((np.arange(3000), distance))[:10].tolist()
        assert [r for r, _ in found] == list(range(1, 11))
        assert recall < 1 or [i for _, i in found] == nearest
    few = neighbours.nearest_neighbours(table.where("vec_id > 2995"), F.col("vec_id") == 2999)
    assert sorted(r["vec_id"] for r in few.collect()) == [2996, 2997, 2998]


def test_samples_take_few_rows_from_all_tasks_together(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "doc_id").repartition(50)
    sample = {r["doc_id"] for r in samples.drawn(rows, 500).collect()}
    assert sample == {r["doc_id"] for r in rows.orderBy(F.xxhash64("doc_id")).limit(500).collect()}
    assert samples.drawn(rows.limit(30), 500).count() == 30 and samples.drawn(rows.limit(0), 5).count() == 0
    assert "xxhash64" in samples.drawn(rows, 500)._jdf.queryExecution().optimizedPlan().toString().split("Filter")[1]


def test_scores_agree_with_held_out_labels(spark, sf001, empty):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    good = quality.quality_scores(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    assert good.where(F.col("kept").cast("int") == F.col("quality")).count() >= 0.95 * good.count()
    toxic = toxicity.toxicity_scores(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    assert toxic.where((F.col("score") >= 0.7).cast("int") == F.col("toxic")).count() >= 0.95 * toxic.count()
    assert quality.quality_scores(empty, labels).count() == toxicity.toxicity_scores(empty, labels).count() == 0


def test_insults_that_clean_texts_hold_once_by_chance_count_where_they_repeat(spark):
    # Made-up words; "grumol" stands for an insult.
    random.seed(11)
    vocabulary = ["".join(random.choices("abcdefghijkl", k=7)) for _ in range(3000)]
    rows = []
    for i in range(1200):
        toxic = int(i % 10 == 0)
        words = random.choices(vocabulary, k=100)
        for at in random.sample(range(100), 4 if toxic else int(i % 4 == 1)):
            words[at] = "grumol" + random.choice(vocabulary)[:3]
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    held_out = F.col("doc_id") % 3 == 0
    scores = toxicity.toxicity_scores(table.select("doc_id", "text"), table.where(~held_out).select("doc_id", "toxic"))
    found = scores.join(table.where(held_out), "doc_id").where("score >= 0.7")
    assert found.where("toxic = 1").count() == 40
    assert found.where("toxic = 0").count() == 0


def test_scores_have_a_value_for_odd_rows(docs, spark):
    labels = spark.createDataFrame([(3, None, None), (7, 1, 0)], "doc_id LONG, quality INT, toxic INT")
    for scores in (quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels)):
        assert scores.where("score BETWEEN 0 AND 1").count() == docs.count()
