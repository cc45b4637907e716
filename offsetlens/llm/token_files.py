"""Token ids of documents in compressed binary blocks, with direct access to each document.

Ids are serialised as little-endian integers (16 bits where the vocabulary
allows).  A zstandard dictionary is trained on a sample of such arrays and
shared by all documents, since short documents alone hold too little repetition.  Every
document is compressed by itself, so one can be read without its neighbours.

A table of blocks holds about ``BLOCK_BYTES`` of compressed documents per row:

``part``, ``block``   order of the blocks: ``doc_id`` ascends over all of them
``tokens_before``     ids of this part before the block
``width``             bytes per id
``dictionary``        SHA-256 of the dictionary; the dictionary itself lies beside the blocks
``doc_ids``, ``offsets``, ``counts``   index: where each document ends in ``payload``, and its ids
``payload``           the compressed documents end to end

Spark's own Parquet writer stores the blocks, so lost tasks leave nothing behind.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offsetlens.llm.samples import drawn
from offsetlens.llm.segments import segment_tokenizer
from offsetlens.llm.text_arrays import batches_of, runs

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 * 1024
#: Documents, and bytes of each, that the dictionary is trained on.
DICTIONARY_SAMPLE, SAMPLE_BYTES = 1000, 8192

_BLOCKS = pa.schema([
    ("part", pa.int32()), ("block", pa.int64()), ("tokens_before", pa.int64()), ("width", pa.int32()),
    ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("payload", pa.binary()),
])
_BLOCK_COLUMNS = (
    "part int, block long, tokens_before long, width int, dictionary string, "
    "doc_ids array<long>, offsets array<long>, counts array<long>, payload binary"
)


def _serialised(docs: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[list, list[bytes], int]]:
    """Ids of documents and their serialised token ids, and the bytes per token id."""
    tokenizer = segment_tokenizer(tokenizer_file)
    narrow = max(tokenizer.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16
    kind, end = (np.dtype("<u2"), 2) if narrow else (np.dtype("<u4"), 4)
    tail = np.array([end_id], kind).tobytes()
    for rows, data, offsets in runs(docs):
        ids, first = tokenizer.encode(data, offsets)
        raw = ids.astype(kind).tobytes()
        yield rows.column("doc_id").to_pylist(), [raw[a * end : b * end] + tail for a, b in zip(first[:-1], first[1:], strict=True)], end


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int) -> bytes:
    """A dictionary for serialised ids, from a sample of documents by hash; empty if there is too little text."""
    schema = pa.schema([("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, raw, _ in _serialised(batches, tokenizer_file, end_id):
            yield batches_of(schema, ids=[r[:SAMPLE_BYTES] for r in raw])

    chosen = drawn(docs.select("doc_id"), DICTIONARY_SAMPLE).distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    samples = [bytes(r["ids"]) for r in sample.limit(DICTIONARY_SAMPLE).mapInArrow(run, "ids binary").toLocalIterator()]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if size >= 1024 and len(samples) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of every text of ``docs`` to the new ``folder``, in ascending ``doc_id`` order.

    Every document ends with ``end_id``; null and empty texts are just that.
    Rows without ``doc_id`` come first, repeated rows stay beside each other.  Other columns are not read.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        part, block, before, ids, counts, frames, size = TaskContext.get().partitionId(), 0, 0, [], [], [], 0

        def full() -> pa.RecordBatch:
            return batches_of(
                _BLOCKS, part=[part], block=[block], tokens_before=[before], width=[width], dictionary=[digest],
                doc_ids=[ids], offsets=[np.cumsum([len(f) for f in frames])], counts=[counts], payload=[b"".join(frames)],
            )

        for doc_ids, raw, width in _serialised(batches, tokenizer_file, end_id):
            for doc_id, tokens in zip(doc_ids, raw, strict=True):
                frame = compressor.compress(tokens)
                ids.append(doc_id)
                frames.append(frame)
                counts.append(len(tokens) // width)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield full()
                    block, before, ids, counts, frames, size = block + 1, before + sum(counts), [], [], [], 0
        if ids:
            yield full()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCK_COLUMNS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of each document.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    ``with_ids`` adds them as ``ids``.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["content"])
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if with_ids:
        fields, columns = [*fields, ("ids", pa.list_(pa.int64()))], f"{columns}, ids array<long>"
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        reader = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                start, width = row.column("start")[0].as_py(), row.column("width")[0].as_py()
                payload = memoryview(row.column("payload")[0].as_buffer())
                ends, counts = (row.column(c)[0].values.to_numpy() for c in ("offsets", "counts"))
                ids = [
                    np.frombuffer(reader.decompress(payload[a:b]), f"<u{width}").astype("<u4")
                    for a, b in zip([0, *ends[:-1]], ends, strict=True)
                ]
                yield batches_of(
                    schema, doc_id=row.column("doc_ids")[0].values, start=start + np.cumsum(counts) - counts,
                    n_tokens=counts, ids_crc32=[zlib.crc32(x) for x in ids], ids=ids if with_ids else None,
                )

    # One row per part: the ids of all parts before it.
    totals = blocks.groupBy("part").agg(F.max(F.col("tokens_before") + F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = totals.select(
        "part", (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before")
    )
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("tokens_before"))
    return placed.select("start", "width", "doc_ids", "offsets", "counts", "payload").mapInArrow(run, columns)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and token ids (``ids``, with the end id) of the given documents; unknown ones have no row, repeated ones several.

    The index says which blocks hold them, and the scan is filtered by these blocks' numbers.  Only the
    documents' own bytes are decompressed.  ``doc_ids`` is a short list, kept on the driver.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["content"])
    wanted = set(doc_ids)
    held = F.exists("doc_ids", lambda x: x.isin(*wanted)) if wanted else F.lit(False)
    places = blocks.where(held).groupBy("part").agg(F.collect_list("block").alias("blocks")).collect()
    here = F.lit(False)
    for part, numbers in places:
        here |= (F.col("part") == part) & F.col("block").isin(numbers)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        reader = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for row in batch.to_pylist():
                spans = zip(row["doc_ids"], [0, *row["offsets"]], row["offsets"], strict=False)
                found = [(doc_id, row["payload"][a:b]) for doc_id, a, b in spans if doc_id in wanted]
                ids = [np.frombuffer(reader.decompress(frame), f"<u{row['width']}").astype(np.int64) for _, frame in found]
                yield batches_of(schema, doc_id=[doc_id for doc_id, _ in found], ids=ids)

    return blocks.where(here).select("width", "doc_ids", "offsets", "payload").mapInArrow(run, "doc_id long, ids array<long>")
