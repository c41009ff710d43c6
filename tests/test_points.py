"""Record parsing, the two-family points table, cell upserts and lookups."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import points as pts
from tessera.plans import point_queries
from tessera.sources.tables import FAMILY_AREA, FAMILY_PROPERTY, SCHEMAS


def _records(spark, lines):
    rows = [(1000 + i, line, "f", i) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["point_records"])


def test_parse_statuses(spark):
    lines = ["1 2 3 4 5 6 7 8 9 10", "1 2 3 4 5 6 7 8 9 10 11", "1 2 3 4 5 6 7 8 9 1e1  ", "1 2 3", "",
             "1  2 3 4 5 6 7 8 9 10", "1 2 3 4 5 6 7 8 9 10 x", "NaN 2 3 4 5 6 7 8 9 10",
             "1e999 2 3 4 5 6 7 8 9 10", "1,5 2 3 4 5 6 7 8 9 10", "1\t2 3 4 5 6 7 8 9 10 11",
             "   ", ".5 5. +1 -2 1.25e+01 3E-1 0 0 0 0", "1 2 3 4 5 6 7 8 9 10 Infinity", "1 2 3"]
    parsed = pts.parse_points(_records(spark, lines)).orderBy("seq").collect()
    assert [r["status"] for r in parsed] == [
        "ok", "ok", "ok", "too_few_fields", "blank", "bad_number", "bad_number", "non_finite",
        "non_finite", "bad_number", "bad_number", "blank", "ok", "ok", "too_few_fields"]
    assert parsed[2]["features"][-1] == 10.0
    assert parsed[12]["features"] == [0.5, 5.0, 1.0, -2.0, 12.5, 0.3, 0.0, 0.0, 0.0, 0.0]
    assert parsed[3]["features"] is None
    counts = {r["status"]: r["n_records"] for r in pts.point_status_counts(pts.parse_points(_records(spark, lines))).collect()}
    assert counts == {"ok": 5, "blank": 2, "bad_number": 4, "too_few_fields": 2, "non_finite": 2}


def test_families_and_latest_record_wins(spark):
    rows = [(7, "1 2 3 4 5 6 7 8 9 10", "f", 1), (7, "11 12 13 14 15 16 17 18 19 20", "f", 5),
            (7, "bad", "f", 9), (8, "0 0 0 0 0 0 0 0 0 1", "f", 2)]
    table = pts.load_points(pts.parse_points(spark.createDataFrame(rows, SCHEMAS["point_records"])))
    got = {r["rec_key"]: r for r in table.collect()}
    assert got[7]["seq"] == 5 and got[7]["Area"]["X1"] == 11.0 and got[7]["Area"]["X5"] == 12.0
    assert got[7]["Property"]["X2"] == 16.0 and got[7]["Property"]["X8"] == 20.0
    vec = {r["rec_key"]: r["features"] for r in pts.vector_view(table).collect()}
    assert vec[7] == [float(x) for x in range(11, 21)]
    area, prop = pts.to_families(F.col("features"))
    again = pts.vector_view(pts.vector_view(table).select("rec_key", area.alias("Area"), prop.alias("Property")))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in pts.vector_view(table).collect())


def test_upsert_cells(spark):
    base_rows = [(1, "1 2 3 4 5 6 7 8 9 10", "f", 1)]
    base = pts.load_points(pts.parse_points(spark.createDataFrame(base_rows, SCHEMAS["point_records"])))

    def t(hour):
        return dt.datetime(2026, 5, 1, hour, tzinfo=dt.timezone.utc)

    cells = [
        (1, "Area", "X1", "100", t(3)), (1, "Area", "X1", "50", t(1)),  # newer wins whatever the order
        (1, "Property", "X8", "7", t(2)), (1, "Property", "X8", "9", t(2)),  # equal time: greater string
        (1, "Area", "x5", "1", t(5)), (1, "Property", "X1", "1", t(5)), (1, "Area", "X9", "1", t(5)),
        (1, "Area", "Y1", None, t(5)), (1, "Area", "Y2", " 1.5", t(5)), (1, "Area", "X6", "NaN", t(5)),
        (2, "Area", "X1", "3.5", t(1)),  # a new key with one cell
        (2, "Area", "X1", "3.5", t(1)),
    ]
    df = spark.createDataFrame(cells, SCHEMAS["point_cells"])
    merged = {r["rec_key"]: r for r in pts.upsert_cells(base, df).collect()}
    assert merged[1]["Area"]["X1"] == 100.0 and merged[1]["Property"]["X8"] == 9.0
    assert merged[1]["Area"]["X5"] == 2.0 and merged[1]["Area"]["Y1"] == 4.0 and merged[1]["complete"]
    assert merged[2]["Area"]["X1"] == 3.5 and merged[2]["Area"]["X5"] is None and not merged[2]["complete"]
    rejects = sorted((r["qualifier"], r["reason"]) for r in pts.cell_rejects(df).collect())
    assert rejects == [("X1", "bad_column"), ("X6", "bad_value"), ("X9", "bad_column"), ("Y1", "no_value"),
                       ("Y2", "bad_value"), ("x5", "bad_column")]


def test_lookup_rows(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "rec_key long, v string")
    keys = spark.createDataFrame([(2,), (2,), (3,)], "rec_key long")
    assert [tuple(r) for r in pts.lookup_rows(table, keys).collect()] == [(2, "b")]


def test_membership_changes_do_not_parse_the_records_again(spark, tmp_dir):
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    tables = {
        "point_records": [(key, " ".join([str(x)] * 10), "f", key) for key, x in enumerate([0, 1, 9, 10])],
        "point_cells": [(0, family, name, "10", at) for family, names in (("Area", FAMILY_AREA), ("Property", FAMILY_PROPERTY)) for name in names],
        "initial_centers": [("center0", [0.0] * 10), ("center1", [10.0] * 10)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_dir}/{name}.parquet")
    changes = point_queries.cluster_membership_changes(spark, tmp_dir)
    assert [tuple(r) for r in changes.collect()] == [(0, 0, 1)]
    assert not [f for f in changes.inputFiles() if "point_records" in f or "point_cells" in f]
