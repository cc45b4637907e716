"""Parsing the batch metadata line by key, in either spelling.

Both the Python-dict spelling ``{'batchWatermarkMs': 0, 'batchTimestampMs': 1626616200136}``
and compact JSON with extra (even nested) keys are read by Spark's JSON parser,
which accepts single-quoted keys and strings.  A value that is not a JSON
integer (a quoted number, a fraction, an overflow) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METADATA_SCHEMA = "batchWatermarkMs: BIGINT, batchTimestampMs: BIGINT"
JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}

# An object: '{' first, '}' last (trailing white space allowed).
OBJECT_PATTERN = r"(?s)^\{.*\}\s*\z"

# Epoch milliseconds of 0001-01-01 00:00:00 and of the last millisecond of 9999-12-31.
MIN_TIMESTAMP_MS = -62135596800000
MAX_TIMESTAMP_MS = 253402300799999


def parse_metadata(line: Column) -> Column:
    """``struct<batchWatermarkMs, batchTimestampMs>``; fields null when unreadable."""
    # Followed by an end mark in an array, so that text after the object, which the parser would skip, shows.
    marked = F.concat(F.lit("["), line, F.lit(', {"_end": true}]'))
    values = F.from_json(marked, f"array<struct<{METADATA_SCHEMA}, _end: BOOLEAN>>", JSON_OPTIONS)

    def checked(read: Column) -> Column:
        parsed = F.get(read, 0)
        is_object = line.rlike(OBJECT_PATTERN) & (F.size(read) == 2) & F.get(read, 1)["_end"]
        return F.struct(
            F.when(is_object, parsed["batchWatermarkMs"]).alias("batchWatermarkMs"),
            F.when(is_object, parsed["batchTimestampMs"]).alias("batchTimestampMs"),
        )

    # As a lambda's argument the JSON is read once per line; written out, it would be read at every use.
    return F.get(F.transform(F.array(values), checked), 0)


def timestamp_in_range(ms: Column) -> Column:
    """True when epoch milliseconds fall within years 1 to 9999."""
    return ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def metadata_is_valid(meta: Column) -> Column:
    """Both keys are integers and the batch time lies within years 1 to 9999."""
    return (
        meta["batchWatermarkMs"].isNotNull()
        & meta["batchTimestampMs"].isNotNull()
        & timestamp_in_range(meta["batchTimestampMs"])
    )
