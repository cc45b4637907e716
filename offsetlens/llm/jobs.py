"""Ready-made corpus jobs: each reads its tables from a folder and runs one operator over all of them.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names; it must hold them at the same path on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetlens.llm import decontamination, line_dedup, near_duplicates, neighbours, piece_sampling
from offsetlens.llm import quality, sharding, simhash, token_counts, token_files, toxicity
from offsetlens.storage import run_folder

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item, with the item."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed binary blocks, and index what was written."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file(TOKENIZER), end_id=2)
    return token_files.read_token_files(spark, folder)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without a third of the labels, which are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    training = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), training).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by its pairs of neighbouring words."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in 16 equally long shards that suit filters on language, source and length."""
    shards = sharding.hilbert_shards(_table(spark, data_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to others, and a digest of the text that stays."""
    return line_dedup.without_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its site, and whether it is kept."""
    return quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives its text back."""
    model = tokenizer_file(PIECES)
    encoded = piece_sampling.with_sampled_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return piece_sampling.with_decoded_text(encoded, model).select(
        "doc_id", "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of documents within three bits."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"))
