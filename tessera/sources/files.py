"""Committed outputs: write a folder whole, reuse it only if it was finished.

Spark's file commit protocol writes ``_SUCCESS`` when a write job commits.
A folder without it is the leftover of a stopped run and is replaced.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a finished write (a ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-string-column DataFrame as text lines, replacing ``path``."""
    lines.write.mode("overwrite").text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing ``path``.

    Exact probabilities are long strings of digits, which Zstandard more than
    halves and Spark's default codec leaves as they are.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def input_mark(spark: SparkSession, df: DataFrame, *arguments: object) -> str:
    """A digest of the files ``df`` reads (path, size, time) and of ``arguments``.

    Stages written for one mark are not reused for another. Rows that come from
    no file get a new mark each time.
    """
    parts = [repr(arguments)]
    for name in sorted(df.inputFiles()) or [uuid.uuid4().hex]:
        fs, path = _fs_path(spark, name)
        status = fs.getFileStatus(path) if fs.exists(path) else None
        parts.append(f"{name} {status.getLen()} {status.getModificationTime()}" if status else name)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def _finished(spark: SparkSession, path: str, mark: str | None) -> bool:
    return is_committed(spark, path) and (mark is None or exists(spark, f"{path.rstrip('/')}/_for-{mark}"))


def _set_mark(spark: SparkSession, path: str, mark: str | None) -> None:
    if mark is not None:
        fs, mark_path = _fs_path(spark, f"{path.rstrip('/')}/_for-{mark}")
        fs.create(mark_path).close()


def stage_parquet(spark: SparkSession, df: DataFrame, path: str, reuse: bool = True, mark: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` unless a finished copy is there; read it back.

    Reading the written folder back cuts the lineage, so later stages and
    retries start from the stored rows instead of recomputing them. With a
    ``mark`` only a copy written for the same one counts.
    """
    if not (reuse and _finished(spark, path, mark)):
        write_parquet(df, path)
        _set_mark(spark, path, mark)
    return spark.read.schema(df.schema).parquet(path)


def stage_text(spark: SparkSession, lines: DataFrame, path: str, reuse: bool = True, mark: str | None = None) -> None:
    """Write text lines to ``path`` unless a finished copy is there, as ``stage_parquet`` does."""
    if not (reuse and _finished(spark, path, mark)):
        write_text_lines(lines, path)
        _set_mark(spark, path, mark)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a folder, or of what a glob names, by name; hidden ones are left out."""
    fs, hpath = _fs_path(spark, path)
    found = fs.globStatus(hpath)
    if not found:
        raise FileNotFoundError(path)
    entries = [e for f in found for e in (fs.listStatus(f.getPath()) if f.isDirectory() else [f])]
    return sorted(str(e.getPath()) for e in entries if e.isFile() and e.getPath().getName()[0] not in "._")


def batch_path(base: str, batch_id: int) -> str:
    """The folder of micro-batch ``batch_id`` under ``base``."""
    return f"{base.rstrip('/')}/batch-{batch_id:012d}"


def committed_batches(spark: SparkSession, base: str, before: int | None = None) -> list[str]:
    """Finished ``batch-<id>`` folders under ``base`` (ids below ``before`` if given), in id order."""
    out = []
    for name in list_children(spark, base):
        if not name.startswith("batch-"):
            continue
        batch_id = int(name[len("batch-"):])
        path = f"{base.rstrip('/')}/{name}"
        if (before is None or batch_id < before) and is_committed(spark, path):
            out.append(path)
    return out


def read_batches(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """Union of the finished batch folders under ``base`` (empty with ``schema`` if none)."""
    paths = committed_batches(spark, base, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
