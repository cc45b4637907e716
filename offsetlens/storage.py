"""Shared-storage helpers: run folders, checkpoints and atomic renames.

Work that must outlive a task (checkpoints, streaming state, intermediate
tables) goes under the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage.  Only a local session without that setting gets a
fresh temporary folder of its own.  File-system operations go through Hadoop's
FileSystem API so that the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and intermediate tables survive the loss of executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offsetlens-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/offsetlens/{name}-{uuid.uuid4().hex}"


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs = _fs(spark, path)
    return str(fs.makeQualified(_jvm_path(spark, path)).toString())


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_jvm_path(spark, path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it is missing)."""
    fs = _fs(spark, folder)
    p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the files directly inside ``folder``."""
    fs = _fs(spark, folder)
    p = _jvm_path(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def file_length(spark: SparkSession, path: str) -> int:
    return int(_fs(spark, path).getFileStatus(_jvm_path(spark, path)).getLen())


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one step, replacing an older ``target``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = _jvm_path(spark, source), _jvm_path(spark, target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    parent = dst.getParent()
    if parent is not None:
        _fs(spark, target).mkdirs(parent)
    gateway = spark.sparkContext._gateway
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    fc.rename(src, dst, options)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to the free path ``target``; file systems that report failure quietly raise here."""
    if not _fs(spark, source).rename(_jvm_path(spark, source), _jvm_path(spark, target)):
        raise OSError(f"could not rename {source} to {target}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's path)."""
    _fs(spark, path).delete(_jvm_path(spark, path), True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small bookkeeping file atomically (write aside, then replace)."""
    fs = _fs(spark, path)
    target = _jvm_path(spark, path)
    parent = target.getParent()
    aside = f"{parent.toString()}/.{target.getName()}.{uuid.uuid4().hex}.tmp"
    out = fs.create(_jvm_path(spark, aside), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace_file(spark, aside, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small bookkeeping file, or None when it does not exist."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The plan is persisted first so that writing the checkpoint does not
    compute it a second time; the checkpoint lives under the session's
    checkpoint folder, so the result survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
