"""The whole corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = (
    "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, n_lines STRING, n_dropped INT, score DOUBLE, bands STRING"
)
SHARED = "This line stands in several documents of the corpus"


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    random.seed(6)
    vocabulary = ["".join(random.choices("abcdefghijklmnoprstu", k=random.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(random.choices(vocabulary, k=n)).capitalize() + "."
    texts = {i: "\n".join(prose(30) for _ in range(4)) for i in range(150)}
    junk = {i: " ".join(random.choices(["|||", "###", "$9$", "CLICK", "CLICK", "77", "=>"], k=90)) for i in range(200, 280)}
    item = prose(25)
    texts[150] = texts[0].replace(" ", "  ")  # a copy but for white space
    texts[151] = texts[1].replace(texts[1].split()[60], "changed", 1)
    texts[152] = f"{prose(80)} {item} {prose(80)}"
    for i in (10, 11, 12):
        texts[i] += "\n" + SHARED
    rows = [(i, t, "en", f"s{i % 4}", len(t), f"kept {i}", i, 0.5, "x") for i, t in {**texts, **junk}.items()]
    odd = [(300, None, None, None, None, None, None, None, None), (301, "", "en", "s1", 0, None, None, None, None)]
    spark.createDataFrame([*rows, *odd], COLUMNS).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 200), 0) for i, *_ in rows if i % 2]
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id LONG, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) - {300, 301} == set(range(150))
    for i in range(150):
        text = texts[i].removesuffix("\n" + SHARED) if i in (10, 11) else texts[i]
        r = kept[i]
        assert (r["text"], r["n_chars"], r["n_lines"], r["n_dropped"], r["bands"]) == (text, len(text), f"kept {i}", i, "x")
        assert len(r["pieces"]) > 50
