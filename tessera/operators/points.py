"""Numeric records → validated points → a keyed table with two column families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import is_finite, is_number, to_double
from tessera.sources.tables import FAMILY_AREA, FAMILY_PROPERTY, POINT_COLUMNS

DIMENSIONS = 10

STATUS_OK = "ok"
# Reasons a record is rejected, in the order they are tested.
RECORD_REASONS = ("blank", "bad_number", "too_few_fields", "non_finite")
# Reasons a cell write is rejected, in the order they are tested.
CELL_REASONS = ("bad_column", "no_value", "bad_value")


def parse_points(records: DataFrame, dim: int = DIMENSIONS) -> DataFrame:
    """Add ``status`` and ``features`` (first ``dim`` values, null unless ok).

    Trailing spaces are dropped, the rest splits on single spaces and every
    field must be a number; then at least ``dim`` fields; then the first
    ``dim`` values must be finite.
    """
    stripped = F.regexp_replace(F.col("line"), " +\\z", "")
    fields = F.split(stripped, " ", -1)
    values = F.transform(F.slice(fields, 1, dim), lambda x: to_double(x))
    status = (
        F.when(stripped == "", F.lit("blank"))
        .when(F.exists(fields, lambda x: ~is_number(x)), F.lit("bad_number"))
        .when(F.size(fields) < dim, F.lit("too_few_fields"))
        .when(F.exists(values, lambda v: ~is_finite(v)), F.lit("non_finite"))
        .otherwise(F.lit(STATUS_OK))
    )
    return records.withColumn("status", status).withColumn(
        "features", F.when(F.col("status") == STATUS_OK, values)
    )


def point_rejects(parsed: DataFrame) -> DataFrame:
    """Records that are not ok: ``(rec_key, seq, source_file, line, reason)``."""
    return parsed.where(F.col("status") != STATUS_OK).select(
        "rec_key", "seq", "source_file", "line", F.col("status").alias("reason")
    )


def point_status_counts(parsed: DataFrame) -> DataFrame:
    """Rows per status, always all five statuses."""
    return _every_status(parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n_records")))


def point_status_keys(parsed: DataFrame) -> DataFrame:
    """Rows and distinct keys per status, always all five statuses."""
    per_key = parsed.groupBy("status", "rec_key").agg(F.count(F.lit(1)).alias("_n"))
    return _every_status(per_key.groupBy("status").agg(F.sum("_n").alias("n_records"), F.count("rec_key").alias("n_keys")))


def _every_status(counts: DataFrame) -> DataFrame:
    """``counts`` with a row for each status, in the order they are tested; zeros where it has none."""
    statuses = counts.sparkSession.createDataFrame(
        list(enumerate((STATUS_OK,) + RECORD_REASONS)), "_o int, status string"
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns if c != "status"]
    return statuses.join(counts, "status", "left").select("status", *numbers, "_o").orderBy("_o").drop("_o")


def to_families(features: Column) -> tuple[Column, Column]:
    """``Area`` and ``Property`` structs from a ten-value vector."""
    area = F.struct(*[F.get(features, i).alias(n) for i, n in enumerate(FAMILY_AREA)])
    prop = F.struct(*[F.get(features, i + len(FAMILY_AREA)).alias(n) for i, n in enumerate(FAMILY_PROPERTY)])
    return area, prop


def to_vector(area: Column, prop: Column) -> Column:
    """The ten-value vector of the two families, in stored order."""
    return F.array(*[area[n] for n in FAMILY_AREA], *[prop[n] for n in FAMILY_PROPERTY])


def load_points(parsed: DataFrame) -> DataFrame:
    """One row per key with an ok record; the greatest ``seq`` wins.

    ``max_by`` is a partial aggregate, so a key written many times is reduced
    map-side before the shuffle.
    """
    latest = (
        parsed.where(F.col("status") == STATUS_OK)
        .groupBy("rec_key")
        .agg(F.max_by("features", "seq").alias("features"), F.max("seq").alias("seq"))
    )
    area, prop = to_families(F.col("features"))
    return latest.select("rec_key", area.alias("Area"), prop.alias("Property"), "seq")


def vector_view(table: DataFrame) -> DataFrame:
    """``(rec_key, features)`` of a points table."""
    return table.select("rec_key", to_vector(F.col("Area"), F.col("Property")).alias("features"))


def _valid_column() -> Column:
    return ((F.col("family") == "Area") & F.col("qualifier").isin(*FAMILY_AREA)) | (
        (F.col("family") == "Property") & F.col("qualifier").isin(*FAMILY_PROPERTY)
    )


def classify_cells(cells: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid write) and ``number``."""
    number = to_double(F.col("value"))
    reason = (
        F.when(~_valid_column(), F.lit("bad_column"))
        .when(F.col("value").isNull(), F.lit("no_value"))
        .when(~(is_number(F.col("value")) & is_finite(number)), F.lit("bad_value"))
    )
    return cells.withColumn("reason", reason).withColumn("number", number)


def cell_rejects(cells: DataFrame) -> DataFrame:
    """Distinct invalid cell writes with the reason."""
    return (
        classify_cells(cells.dropDuplicates())
        .where(F.col("reason").isNotNull())
        .select("rec_key", "family", "qualifier", "value", "written_at", "reason")
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """Per key, the winning valid write of each of the ten cells (null if none).

    One partial aggregate per key: for each column, the greatest
    ``(written_at, value)`` among its valid writes.
    """
    valid = classify_cells(cells).where(F.col("reason").isNull())
    winners = [
        F.max(F.when(F.col("qualifier") == q, F.struct("written_at", "value", "number"))).alias(q)
        for q in POINT_COLUMNS
    ]
    return valid.groupBy("rec_key").agg(*winners).select(
        "rec_key", *[F.col(q)["number"].alias(q) for q in POINT_COLUMNS]
    )


def upsert_cells(table: DataFrame, cells: DataFrame) -> DataFrame:
    """Merge cell writes into a points table: ``(rec_key, Area, Property, complete)``.

    A full outer join on the key: written cells replace base cells, the rest
    keep their base value, and keys only written to are inserted.
    """
    updates = latest_cells(cells)
    base = table.select(
        "rec_key", *[F.col(f"{fam}.{q}").alias(f"_b_{q}") for fam, qs in (("Area", FAMILY_AREA), ("Property", FAMILY_PROPERTY)) for q in qs]
    )
    merged = base.join(updates, "rec_key", "full")
    cols = {q: F.coalesce(F.col(q), F.col(f"_b_{q}")) for q in POINT_COLUMNS}
    area = F.struct(*[cols[q].alias(q) for q in FAMILY_AREA])
    prop = F.struct(*[cols[q].alias(q) for q in FAMILY_PROPERTY])
    complete = F.lit(True)
    for q in POINT_COLUMNS:
        complete = complete & cols[q].isNotNull()
    return merged.select("rec_key", area.alias("Area"), prop.alias("Property"), complete.alias("complete"))


def lookup_rows(table: DataFrame, keys: DataFrame, key: str = "rec_key") -> DataFrame:
    """Rows of ``table`` whose key is in ``keys``; each row at most once."""
    return table.join(keys.select(key), key, "left_semi")
