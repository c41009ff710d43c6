"""Fixed schemas of the input tables and a reader that never infers one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_F = T.StructField

FAMILY_AREA = ("X1", "X5", "X6", "Y1", "Y2")
FAMILY_PROPERTY = ("X2", "X3", "X4", "X7", "X8")
# Column names of a point's ten values, in stored vector order.
POINT_COLUMNS = FAMILY_AREA + FAMILY_PROPERTY

AREA_TYPE = T.StructType([_F(n, T.DoubleType()) for n in FAMILY_AREA])
PROPERTY_TYPE = T.StructType([_F(n, T.DoubleType()) for n in FAMILY_PROPERTY])

SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": T.StructType(
        [
            _F("file_path", T.StringType()),
            _F("line_no", T.LongType()),
            _F("text", T.StringType()),
            _F("landed_at", T.TimestampType()),
        ]
    ),
    "sentence_records": T.StructType(
        [_F("file_path", T.StringType()), _F("line_no", T.LongType()), _F("record", T.StringType())]
    ),
    "point_records": T.StructType(
        [
            _F("rec_key", T.LongType()),
            _F("line", T.StringType()),
            _F("source_file", T.StringType()),
            _F("seq", T.LongType()),
        ]
    ),
    "point_cells": T.StructType(
        [
            _F("rec_key", T.LongType()),
            _F("family", T.StringType()),
            _F("qualifier", T.StringType()),
            _F("value", T.StringType()),
            _F("written_at", T.TimestampType()),
        ]
    ),
    "initial_centers": T.StructType(
        [_F("center_key", T.StringType()), _F("features", T.ArrayType(T.DoubleType()))]
    ),
    "probe_sentences": T.StructType([_F("probe_id", T.LongType()), _F("text", T.StringType())]),
}

POINTS_TABLE_SCHEMA = T.StructType(
    [
        _F("rec_key", T.LongType()),
        _F("Area", AREA_TYPE),
        _F("Property", PROPERTY_TYPE),
        _F("seq", T.LongType()),
    ]
)

CENTERS_TABLE_SCHEMA = T.StructType(
    [
        _F("cid", T.IntegerType()),
        _F("center_key", T.StringType()),
        _F("Area", AREA_TYPE),
        _F("Property", PROPERTY_TYPE),
    ]
)


def table_path(root: str, name: str) -> str:
    """The Parquet file of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
