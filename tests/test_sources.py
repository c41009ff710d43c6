"""Sources and sinks round-trip: SequenceFiles, key/value text, committed stages."""

import random
from pathlib import Path

from pyspark.sql import functions as F

from tessera.operators import index
from tessera.sources import files
from tessera.sources.sequence import read_sequence_records
from tessera.sources.text import read_key_value, read_lines, write_key_value


def test_sequence_file_round_trip(spark, tmp_dir):
    rows = [(2**33 + i, " ".join(str(i + j) for j in range(10))) for i in range(25)]
    spark.sparkContext.parallelize(rows, 3).saveAsSequenceFile(tmp_dir + "/seq")
    got = read_sequence_records(spark, tmp_dir + "/seq").orderBy("seq").collect()
    assert sorted((r["rec_key"], r["line"]) for r in got) == rows
    assert [r["seq"] for r in got] == list(range(25))
    # Within each written file (a run of consecutive keys) seq follows file order.
    seq = {r["rec_key"]: r["seq"] for r in got}
    for lo, hi in ((0, 8), (8, 16), (16, 25)):
        keys = [2**33 + i for i in range(lo, hi)]
        assert [seq[k] for k in keys] == sorted(seq[k] for k in keys)


def test_key_value_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(3, "c\td"), (1, "a"), (2, "")], "k long, v string")
    write_key_value(df, "k", "v", tmp_dir + "/kv", order_by=["k"])
    back = read_key_value(spark, tmp_dir + "/kv").orderBy("key").collect()
    assert [(r["key"], r["value"]) for r in back] == [("1", "a"), ("2", ""), ("3", "c\td")]


def test_stage_reuses_only_finished_output(spark, tmp_dir):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    path = tmp_dir + "/stage"
    spark.range(1).write.parquet(path + "/junk")
    assert not files.is_committed(spark, path)
    first = files.stage_parquet(spark, df, path)
    assert files.is_committed(spark, path) and first.count() == 5
    again = files.stage_parquet(spark, spark.range(2).withColumn("x", F.col("id")), path)
    assert again.count() == 5


def test_clustering_job_reads_sequence_files(spark, tmp_dir):
    from tessera.plans import clustering
    from tessera.sources.tables import read_table

    from .conftest import data_root

    root = data_root() + "/sf0.001"
    table = read_table(spark, root, "point_records").orderBy("seq").collect()
    # Keys above 2^31 are written as LongWritable, as the loader expects.
    spark.sparkContext.parallelize([(r["rec_key"], r["line"]) for r in table], 1).saveAsSequenceFile(tmp_dir + "/seq")
    from_table = clustering.cluster_point_records(
        spark, root + "/point_records.parquet", tmp_dir + "/p1", tmp_dir + "/c1", 4)
    from_seq = clustering.cluster_point_records(
        spark, tmp_dir + "/seq", tmp_dir + "/p2", tmp_dir + "/c2", 4, records_format="sequence")
    a = sorted(from_table.collect())
    b = sorted(from_seq.collect())
    # Means are sums in partition order, so only the last bits may differ.
    assert [(r["cid"], r["n_points"], r["rounds"], r["converged"]) for r in a] == [
        (r["cid"], r["n_points"], r["rounds"], r["converged"]) for r in b]
    import numpy as np

    np.testing.assert_allclose([r["features"] for r in a], [r["features"] for r in b], rtol=1e-12)
    assert spark.read.parquet(tmp_dir + "/c2").count() == 4


def test_text_records_are_keyed_by_line(spark, tmp_dir):
    from tessera.plans import clustering

    with open(tmp_dir + "/a.txt", "w") as f:
        f.write("1 2 3 4 5 6 7 8 9 10\n\nx\n")
    recs = clustering.read_records(spark, tmp_dir + "/a.txt", "text").orderBy("seq").collect()
    assert [(r["rec_key"], r["line"]) for r in recs] == [(0, "1 2 3 4 5 6 7 8 9 10"), (1, ""), (2, "x")]


def test_lines_are_numbered_across_blocks_without_a_shuffle(spark, tmp_dir):
    lines = {"a.txt": [f"{i} " + "x" * (i % 50) for i in range(500)], "b.txt": [""] * 3, "c.txt": [], "d.txt": ["y" * 5000, "", "z"] * 20}
    for name, some in lines.items():
        with open(f"{tmp_dir}/{name}", "w") as f:
            f.writelines(line + "\n" for line in some)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_lines(spark, tmp_dir, line_sep="\n", total_col="n")
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    wanted = [(name, i, line) for name in sorted(lines) for i, line in enumerate(lines[name])]
    found = sorted((r["n"], r["file_path"].rsplit("/", 1)[1], r["line_no"], r["text"]) for r in rows)
    assert found == [(n, *row) for n, row in enumerate(wanted)]
    assert "Repartition" not in plan and "strategy=broadcast" in plan


def test_line_numbers_do_not_depend_on_the_broadcast(spark, tmp_dir):
    from tessera.operators.numbering import number_by_blocks

    spark.range(0, 90, 1, 3).selectExpr("cast(id as string) value").write.text(tmp_dir + "/t")
    raw = spark.read.text(tmp_dir + "/t").selectExpr("_metadata.file_path f", "_metadata.file_block_start b", "value")
    small, large = (sorted(number_by_blocks(raw, "f", "b", broadcast_blocks=n).collect()) for n in (10, 0))
    assert small == large and {r["line_no"] for r in small} == set(range(30))


def test_stored_digits_take_less_than_half_their_size(spark, tmp_dir):
    draw = random.Random(3)
    digits = ["".join(draw.choices("0123456789", k=2000)) for _ in range(200)]
    files.stage_parquet(spark, spark.createDataFrame([(x,) for x in digits], "probability string").coalesce(1), f"{tmp_dir}/digits")
    assert sum(f.stat().st_size for f in Path(tmp_dir, "digits").glob("part-*")) < 200_000


def test_index_keeps_negative_and_large_ids(spark):
    tokens = [(sid, pos, "a") for sid in (-(10**18) + 1, -9, -8, -1, 0, 7, 8, 10**18 - 1) for pos in (0, 3, 70_000)]
    found = index.index_blocks(spark.createDataFrame(tokens, "sid long, pos int, word string"), span=8)
    assert dict(found.dtypes)["postings"] == "array<struct<sid:bigint,pos:int>>"
    assert sorted((p["sid"], p["pos"], "a") for r in found.collect() for p in r["postings"]) == sorted(tokens)
