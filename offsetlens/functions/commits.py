"""Parsing commit lines: ``"topic": {"partition" : "offset", ...}``.

The topic sits between an opening quote and its matching closing quote
(straight closes straight, right typographic closes left typographic).  The map
in braces holds one or more entries ``quoted partition : quoted offset``
separated by commas, with any spacing and straight or typographic quotes.
Values are decimal digits of any width; they become INT and BIGINT.

Lines are tested and parsed by regular expressions evaluated in the JVM;
lines already known to be valid are cut apart with plain string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_Q = "[\"“”]"
_QS = "[^\"“”]*"
_ENTRY = rf"{_Q}({_QS}){_Q}\s*:\s*{_Q}({_QS}){_Q}"
_ENTRY_NC = rf"{_Q}{_QS}{_Q}\s*:\s*{_Q}{_QS}{_Q}"

# group 1: topic in straight quotes, group 2: topic in typographic quotes, group 3: map body.
COMMIT_PATTERN = "(?s)^(?:\"([^\"]*)\"|“([^”]*)”)" + r"\s*:\s*\{(.*)\}\s*\z"
MAP_BODY_PATTERN = rf"^\s*{_ENTRY_NC}(?:\s*,\s*{_ENTRY_NC})*+\s*\z"
ENTRY_PATTERN = _ENTRY
DIGITS_PATTERN = r"^[0-9]+\z"


def _decimal(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast(type_name))


def commit_topic(line: Column) -> Column:
    """Topic name of a commit line, kept exactly; null when the line is not readable."""
    matches = line.rlike(COMMIT_PATTERN)
    straight = F.regexp_extract(line, COMMIT_PATTERN, 1)
    typographic = F.regexp_extract(line, COMMIT_PATTERN, 2)
    return F.when(matches, F.when(line.startswith('"'), straight).otherwise(typographic))


def commit_entries(line: Column) -> Column:
    """``array<struct<entryNo, rawPartition, rawOffset, topicPartition, currentOffset>>``.

    Null when the line's map cannot be read.  ``topicPartition`` and
    ``currentOffset`` are null for values that are not decimal digits or do not
    fit INT and BIGINT.
    """
    body = F.regexp_extract(line, COMMIT_PATTERN, 3)
    readable = line.rlike(COMMIT_PATTERN) & body.rlike(MAP_BODY_PATTERN)
    raw_partitions = F.regexp_extract_all(body, F.lit(ENTRY_PATTERN), 1)
    raw_offsets = F.regexp_extract_all(body, F.lit(ENTRY_PATTERN), 2)
    pairs = F.zip_with(
        raw_partitions,
        raw_offsets,
        lambda p, o: F.struct(p.alias("rawPartition"), o.alias("rawOffset")),
    )
    typed = F.transform(
        pairs,
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("entryNo"),
            e["rawPartition"].alias("rawPartition"),
            e["rawOffset"].alias("rawOffset"),
            _decimal(e["rawPartition"], "int").alias("topicPartition"),
            _decimal(e["rawOffset"], "bigint").alias("currentOffset"),
        ),
    )
    return F.when(readable, typed)


def commit_is_valid(topic: Column, entries: Column) -> Column:
    """A readable line whose entries all carry an INT partition and a BIGINT offset."""
    return (
        topic.isNotNull()
        & entries.isNotNull()
        & (F.size(entries) > 0)
        & F.forall(
            entries, lambda e: e["topicPartition"].isNotNull() & e["currentOffset"].isNotNull()
        )
    )


# A whole valid commit line: quoted topic, colon, and a non-empty map of quoted
# decimal partitions to quoted decimal offsets.
_ENTRY_DIGITS = rf"{_Q}[0-9]+{_Q}\s*:\s*{_Q}[0-9]+{_Q}"
VALID_COMMIT_PATTERN = (
    "^(?:\"[^\"]*\"|“[^”]*”)"
    + rf"\s*:\s*\{{\s*{_ENTRY_DIGITS}(?:\s*,\s*{_ENTRY_DIGITS})*+\s*\}}\s*\z"
)
# A partition with ten or more significant digits, or an offset with nineteen or
# more, may overflow INT or BIGINT; only such lines need the exact range test.
_MAY_OVERFLOW_PATTERN = (
    rf"{_Q}0*[1-9][0-9]{{9,}}{_Q}\s*:|:\s*{_Q}0*[1-9][0-9]{{18,}}{_Q}"
)


def commit_line_is_valid(line: Column) -> Column:
    """True for a commit line whose topic, map and every entry are well formed."""
    exact = commit_is_valid(commit_topic(line), commit_entries(line))
    return line.rlike(VALID_COMMIT_PATTERN) & F.when(
        line.rlike(_MAY_OVERFLOW_PATTERN), exact
    ).otherwise(F.lit(True))


def commit_body(line: Column) -> Column:
    """The text inside the braces of a readable commit line."""
    return F.regexp_extract(line, COMMIT_PATTERN, 3)


def raw_partitions(body: Column) -> Column:
    """Partition texts of the entries of a map body, in order."""
    return F.regexp_extract_all(body, F.lit(ENTRY_PATTERN), 1)


def raw_offsets(body: Column) -> Column:
    """Offset texts of the entries of a map body, in order."""
    return F.regexp_extract_all(body, F.lit(ENTRY_PATTERN), 2)


def is_readable_commit(line: Column) -> Column:
    """The line is a quoted topic and a map of quoted entries (values unchecked)."""
    return line.rlike(COMMIT_PATTERN) & commit_body(line).rlike(MAP_BODY_PATTERN)


def decimal_int(text: Column) -> Column:
    """INT value of a text of decimal digits; null otherwise or on overflow."""
    return _decimal(text, "int")


def decimal_bigint(text: Column) -> Column:
    """BIGINT value of a text of decimal digits; null otherwise or on overflow."""
    return _decimal(text, "bigint")


def valid_line_topic(line: Column) -> Column:
    """Topic of a line known to be a valid commit line (no regular expression needed)."""
    rest = F.substr(line, F.lit(2))
    return F.when(line.startswith('"'), F.substring_index(rest, '"', 1)).otherwise(
        F.substring_index(rest, "”", 1)
    )


def valid_line_entries(line: Column, topic: Column) -> Column:
    """``partition:offset`` texts of a line known to be a valid commit line.

    After the quoted topic the map is the text between the first '{' and the
    first '}'; with quotes and blanks removed its entries are digits joined by
    ':' and separated by ','.
    """
    rest = F.substr(line, F.length(topic) + 3)
    body = F.substring_index(F.substring_index(rest, "}", 1), "{", -1)
    return F.split(F.regexp_replace(body, "[\\s\"“”]", ""), ",", -1)


def split_tokens(line: Column) -> Column:
    """The line split at every single space U+0020, empty tokens kept."""
    return F.split(line, " ", -1)
