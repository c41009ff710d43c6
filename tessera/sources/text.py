"""Text-line sources and sinks: raw lines, key/value lines, reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.numbering import number_by_blocks


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None, total_col: str | None = None) -> DataFrame:
    """Read text files as ``(file_path, line_no, text)``, blank lines kept.

    ``line_no`` is the 0-based line number within the file. Spark splits
    large files into blocks read by separate tasks, so the number is built
    from the line counts of earlier blocks and the row's place inside its
    own; see ``tessera.operators.numbering.number_by_blocks``. ``total_col``
    adds the line's position over all files, in the order of their paths. By
    default a line ends at LF, CR or CRLF; ``line_sep`` names the one
    separator to use instead.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("text"),
    )
    numbered = number_by_blocks(raw, "file_path", "block_start", "line_no", total_col)
    return numbered.select("file_path", "line_no", "text", *([total_col] if total_col else []))


def split_key_value(record: Column, sep: str = "\t") -> tuple[Column, Column]:
    """Split at the first ``sep``; with none, the key is the whole record and the value ''."""
    at = F.instr(record, sep)
    key = F.when(at > 0, record.substr(F.lit(1), at - F.lit(1))).otherwise(record)
    value = F.when(at > 0, record.substr(at + F.lit(len(sep)), F.lit(2**31 - 1))).otherwise(F.lit(""))
    return key, value


def read_key_value(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read ``key SEP value`` lines as ``(file_path, line_no, key, value)``."""
    lines = read_lines(spark, path)
    key, value = split_key_value(F.col("text"), sep)
    return lines.select("file_path", "line_no", key.alias("key"), value.alias("value"))


def key_value_lines(key: Column, value: Column, sep: str = "\t") -> Column:
    """One text line ``key SEP value``."""
    return F.concat(key.cast("string"), F.lit(sep), value.cast("string"))


def write_key_value(df: DataFrame, key: str, value: str, path: str, order_by: list[str] | None = None,
                    sep: str = "\t") -> None:
    """Write ``key SEP value`` lines, replacing ``path``.

    With ``order_by``, lines are written in that order across the output
    files (a range-partitioned sort, not a single task).
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(key_value_lines(F.col(key), F.col(value), sep).alias("value")).write.mode("overwrite").text(path)
