"""Clustering jobs: load records into the points table, seed, cluster, write centers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kmeans as km
from tessera.operators import points as pts
from tessera.sources import files
from tessera.sources.sequence import read_sequence_records
from tessera.sources.text import read_lines
from tessera.sources.tables import POINTS_TABLE_SCHEMA, SCHEMAS

CENTER_PATTERN = "^center([0-9]+)$"


def seed_centers(initial: DataFrame) -> DataFrame:
    """``(cid, center_key, features)`` from ``center<n>`` keyed centers."""
    cid = F.regexp_extract("center_key", CENTER_PATTERN, 1).cast("int")
    return initial.select(cid.alias("cid"), "center_key", "features")


def centers_table(centers: DataFrame) -> DataFrame:
    """Centers as stored: ``(cid, center_key, Area, Property)``."""
    area, prop = pts.to_families(F.col("features"))
    key = F.concat(F.lit("center"), F.col("cid").cast("string"))
    if "center_key" in centers.columns:
        key = F.coalesce(F.col("center_key"), key)
    return centers.select("cid", key.alias("center_key"), area.alias("Area"), prop.alias("Property"))


def write_centers_table(centers: DataFrame, path: str) -> None:
    """Replace the centers table as a whole."""
    files.write_parquet(centers_table(centers), path)


def load_sequence_files(spark: SparkSession, path: str, points_path: str, quarantine_path: str) -> DataFrame:
    """Load SequenceFiles into the points table; returns ``(status, n_records, n_keys)``.

    The table is replaced as a whole, and rejected records are quarantined
    with their reason.
    """
    records = read_sequence_records(spark, path).withColumn("source_file", F.lit(path))
    load_points_table(spark, records, points_path, quarantine_path)
    return pts.point_status_keys(pts.parse_points(records))


def load_points_table(spark: SparkSession, records: DataFrame, points_path: str, quarantine_path: str,
                      min_rows: int = 0) -> DataFrame:
    """Parse records, quarantine rejects and replace the points table; returns it read back.

    ``min_rows`` is checked before the table is replaced.
    """
    parsed = pts.parse_points(records)
    table = pts.load_points(parsed)
    if min_rows:
        # Counted before anything is written; kept so the write does not recompute it.
        table = table.persist(StorageLevel.MEMORY_AND_DISK)
        n = table.count()
        if n < min_rows:
            table.unpersist()
            raise ValueError(f"k = {min_rows} is above the number of points ({n})")
    files.write_parquet(pts.point_rejects(parsed), quarantine_path)
    files.write_parquet(table, points_path)
    table.unpersist()
    return spark.read.schema(POINTS_TABLE_SCHEMA).parquet(points_path)


RECORD_FORMATS = ("parquet", "sequence", "text")


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Numeric records ``(rec_key, line, source_file, seq)`` from ``path``.

    ``parquet``: a table with that fixed schema. ``sequence``: SequenceFiles of
    ``LongWritable`` key and ``Text`` line, ``seq`` in read order. ``text``:
    plain lines of numbers, keyed and ordered by their dense line number in
    (file, line) order.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS["point_records"]).parquet(path)
    if fmt == "sequence":
        recs = read_sequence_records(spark, path)
        return recs.select("rec_key", "line", F.lit(path).alias("source_file"), "seq")
    if fmt == "text":
        lines = read_lines(spark, path, line_sep="\n", total_col="seq")
        return lines.select(F.col("seq").alias("rec_key"), F.col("text").alias("line"),
                            F.col("file_path").alias("source_file"), "seq")
    raise ValueError(f"records format must be one of {RECORD_FORMATS}")


def cluster_point_records(spark: SparkSession, records_path: str, points_path: str, centers_path: str, k: int,
                          seed: int = 100, tol: float = 0.1, max_rounds: int = 100,
                          quarantine_path: str | None = None, state_dir: str | None = None,
                          records_format: str = "parquet") -> DataFrame:
    """Whole clustering job; returns ``(cid, center_key, features, n_points, rounds, converged)``.

    Arguments are checked before any table is written, ``k`` against the
    number of loaded points too. The points table is replaced and never
    modified by clustering; the centers table is replaced at the end.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be an integer of at least 1")
    if records_format not in RECORD_FORMATS:
        raise ValueError(f"records format must be one of {RECORD_FORMATS}")
    paths = [records_path, points_path, centers_path]
    if any(not p for p in paths) or len({p.rstrip('/') for p in paths}) != 3:
        raise ValueError("records, points and centers paths must be given and distinct")
    if not files.exists(spark, records_path):
        raise FileNotFoundError(records_path)
    quarantine = quarantine_path or points_path.rstrip("/") + ".rejects"
    records = read_records(spark, records_path, records_format)
    table = load_points_table(spark, records, points_path, quarantine, min_rows=k)
    points = pts.vector_view(table)
    start = km.collect_centers(km.init_centers(points, k, seed))
    run = km.kmeans(points, start, tol, max_rounds, state_dir=state_dir)
    result = run.result(spark).withColumn("center_key", F.concat(F.lit("center"), F.col("cid").cast("string")))
    write_centers_table(result, centers_path)
    return result.select("cid", "center_key", "features", "n_points", "rounds", "converged")
