"""Token counts from a tokenizer compiled into transducers.

``token_transducer`` says how they are built.  A task joins the bytes of many texts, cuts them into
equal chunks wherever those end, and composes the chunks' state maps.  So one very long text is
no slower than many short ones.  Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.llm.text_arrays import batches_of, runs
from offsetlens.llm.token_transducer import token_transducer


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the
    ``tokenizers`` library, at the same path on every executor.  Counts are those
    of the library for the whole text, without added special tokens.  Null and
    empty texts have no bytes and no tokens.  Other columns are not read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = token_transducer(tokenizer_file)
        for rows, data, offsets in runs(batches):
            yield batches_of(
                schema,
                doc_id=rows.column("doc_id").cast(pa.int64()),
                n_bytes=np.diff(offsets),
                n_tokens=transducer.counts(data, offsets),
            )

    counts = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
