"""From delivered log files to the log tree, its versions and its read files.

Deliveries repeat (identical copies) and rewrite paths (later versions).  The
*log tree* is the state after all deliveries were applied in modification
order: one row per path, its latest version.  A *version* is a distinct
(path, modification_time).  *Read files* are the tree's ``dir/name.txt``
entries one level below the root, the only files the log reader parses.

Both reductions are one shuffle keyed by path.  The latest version is the row
with no successor in write order (``lead`` is null), a window that keeps
column pruning intact for queries that never touch ``content``.  Unlike a
``row_number() = 1`` filter it is not rewritten into a map-side group limit,
which would sort every input row to drop the few percent that are copies.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.functions.paths import is_read_file

LATEST_LOG_TREE_SQL = """
SELECT path, modification_time, length, content
FROM log_files
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
"""


def latest_log_tree(log_files: DataFrame) -> DataFrame:
    """One row per distinct path: the version with the greatest modification_time."""
    in_order = Window.partitionBy("path").orderBy("modification_time")
    return (
        log_files.withColumn("_next", F.lead(F.lit(1)).over(in_order))
        .where(F.col("_next").isNull())
        .drop("_next")
    )


def tree_as_of(log_files: DataFrame, as_of) -> DataFrame:
    """The log tree as it stood at ``as_of``: latest version not later than it, per path."""
    return latest_log_tree(log_files.where(F.col("modification_time") <= F.lit(as_of)))


def distinct_versions(log_files: DataFrame) -> DataFrame:
    """One row per distinct (path, modification_time); copies are identical rows."""
    return log_files.distinct()


def read_files(files: DataFrame) -> DataFrame:
    """Keep ``dir/name.txt`` paths exactly one level below the root."""
    return files.where(is_read_file(F.col("path")))


def files_in_dirs(files: DataFrame, dirs: list[str]) -> DataFrame:
    """Keep files whose directory is one of ``dirs`` (exact names).

    Written as prefix tests on ``path`` so that Parquet row groups of other
    directories are skipped at the scan.
    """
    wanted = list(dict.fromkeys(dirs))
    if not wanted:
        return files.where(F.lit(False))
    tests = [F.col("path").startswith(d + "/") for d in wanted]
    while len(tests) > 1:  # joined in pairs: a chain of thousands would be too deep for the planner
        tests = [reduce(or_, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return files.where(tests[0])
