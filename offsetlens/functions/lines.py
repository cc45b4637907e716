"""Splitting whole-file text into lines and classifying them.

Lines end at CRLF, CR or LF.  One final terminator ends the last line and does
not start a new one; a zero-byte file has no lines; a missing final terminator
still yields the last line.  Everything stays a native array expression, so a
file is split inside the task that scanned it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The left typographic double quote, accepted wherever a straight one opens a commit line.
LEFT_QUOTE = "“"


def normalize_breaks(content: Column) -> Column:
    """``content`` with every CRLF and lone CR turned into LF (untouched when it has no CR)."""
    return F.when(F.instr(content, "\r") > 0, F.regexp_replace(content, r"\r\n?", "\n")).otherwise(content)


def split_lines(content: Column) -> Column:
    """``array<string>`` of the lines of ``content``, without terminators."""
    text = normalize_breaks(content)
    body = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def is_metadata(line: Column) -> Column:
    """A metadata line starts with '{' as its very first character."""
    return line.startswith("{")


def is_commit(line: Column) -> Column:
    """A commit line starts with a straight '"' or a left typographic quote."""
    return line.startswith('"') | line.startswith(LEFT_QUOTE)


def line_kind(line: Column) -> Column:
    """Kind of one line, first that applies: blank, metadata, commit, version, other."""
    return (
        F.when(line.rlike(r"^\s*\z"), F.lit("blank"))
        .when(is_metadata(line), F.lit("metadata"))
        .when(is_commit(line), F.lit("commit"))
        .when(line.rlike(r"^v[0-9]+\z"), F.lit("version"))
        .otherwise(F.lit("other"))
    )
