"""Column expressions over log file paths relative to the log root.

A path is compared as an exact string: no case folding, no Unicode
normalisation, no percent decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A read log file sits exactly one directory below the root: "dir/name.txt",
# dir non-empty, the suffix ".txt" matched case-sensitively.
READ_FILE_PATTERN = r"^[^/]+/[^/]*\.txt\z"


def is_read_file(path: Column) -> Column:
    """True for paths the log reader picks up: ``dir/name.txt`` one level down."""
    return path.rlike(READ_FILE_PATTERN)


def dir_part(path: Column) -> Column:
    """The directory part of ``dir/name`` (the job name), exactly as stored."""
    return F.substring_index(path, "/", 1)


def name_part(path: Column) -> Column:
    """The file name part of ``dir/name``."""
    return F.substring_index(path, "/", -1)


def job_name(path: Column) -> Column:
    """Job name of a read file: its parent directory, independent of the root's depth."""
    return dir_part(path)
