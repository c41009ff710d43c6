"""Streams over arriving numeric records and cell writes.

Records and cell writes are kept as append-only logs, one committed folder per
micro-batch, and the table is resolved from the log with the same partial
aggregates the batch jobs use: the greatest ``seq`` per key, the newest write
per cell. A late record or write therefore lands in the right place however
out of order it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import kmeans as km
from tessera.operators import points as pts
from tessera.sources import files
from tessera.sources.tables import SCHEMAS
from tessera.streaming.common import file_stream, run_micro_batches

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("rec_key", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)


def load_points(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Log ok records per batch, quarantine rejects; returns the resolved points table."""
    log_dir, rejects_dir = f"{out_dir}/records", f"{out_dir}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = pts.parse_points(batch).persist()
        files.write_parquet(pts.point_rejects(parsed), files.batch_path(rejects_dir, batch_id))
        files.write_parquet(parsed.where(F.col("status") == pts.STATUS_OK).select(*PARSED_SCHEMA.names),
                            files.batch_path(log_dir, batch_id))
        parsed.unpersist()

    stream = file_stream(spark, source, SCHEMAS["point_records"], max_files_per_trigger)
    run_micro_batches(stream, process, checkpoint)
    return pts.load_points(files.read_batches(spark, log_dir, PARSED_SCHEMA))


def upsert_cells(spark: SparkSession, base: DataFrame, source: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Log valid cell writes per batch, quarantine invalid ones; returns the merged table."""
    log_dir, rejects_dir = f"{out_dir}/cells", f"{out_dir}/rejects"
    cell_schema = SCHEMAS["point_cells"]

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = pts.classify_cells(batch).persist()
        files.write_parquet(
            pts.cell_rejects(batch), files.batch_path(rejects_dir, batch_id)
        )
        files.write_parquet(classified.where(F.col("reason").isNull()).select(*cell_schema.names),
                            files.batch_path(log_dir, batch_id))
        classified.unpersist()

    stream = file_stream(spark, source, cell_schema, max_files_per_trigger)
    run_micro_batches(stream, process, checkpoint)
    return pts.upsert_cells(base, files.read_batches(spark, log_dir, cell_schema))


ASSIGNED_SCHEMA = T.StructType(
    [
        T.StructField("rec_key", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("cid", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def assign_points(spark: SparkSession, source: str, centers: km.Centers, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Assign ok records to fixed centers as they arrive, quarantine rejects.

    Returns, per key, the assignment of its latest ok record.
    """
    assigned_dir, rejects_dir = f"{out_dir}/assigned", f"{out_dir}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = pts.parse_points(batch).persist()
        files.write_parquet(pts.point_rejects(parsed), files.batch_path(rejects_dir, batch_id))
        assigned = km.assign_nearest(parsed.where(F.col("status") == pts.STATUS_OK), centers, keep=["seq"])
        files.write_parquet(assigned.select(*ASSIGNED_SCHEMA.names), files.batch_path(assigned_dir, batch_id))
        parsed.unpersist()

    stream = file_stream(spark, source, SCHEMAS["point_records"], max_files_per_trigger)
    run_micro_batches(stream, process, checkpoint)
    log = files.read_batches(spark, assigned_dir, ASSIGNED_SCHEMA)
    latest = log.groupBy("rec_key").agg(F.max_by(F.struct("seq", "cid", "distance"), "seq").alias("a"))
    return latest.select("rec_key", "a.seq", "a.cid", "a.distance")
