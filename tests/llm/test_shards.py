"""Shards against plain splitting, and written shards against their input."""

from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.shards import assign_shards, write_shards


def _split(docs, limit, name=""):
    """``{id: shard}``: halve what exceeds the limit by the next bit of its address."""
    if len(docs) == 1 or sum(size for _, _, size in docs) <= limit:
        return {i: name for i, _, _ in docs}
    parts = ([d for d in docs if d[1][len(name)] == bit] for bit in "01")
    return {i: shard for bit, part in zip("01", parts, strict=True) if part for i, shard in _split(part, limit, name + bit).items()}


def test_only_shards_above_the_limit_split(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.expr("repeat('x', int(if(id = 5, 900, id % 40)))").alias("text"))
    address = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    expected = _split([tuple(r) for r in docs.select("doc_id", address, F.length("text")).collect()], 500)
    assert {r["doc_id"]: r["shard"] for r in assign_shards(docs, 500).collect()} == expected
    assert len(set(expected.values())) > 10


def test_written_shards_hold_every_row(spark, tmp_dir):
    # Made-up rows: without an id, of one id, repeated whole, and with names that the operator uses itself.
    rows = [(None, "a" * 9, 1, "u"), (None, None, 2, "v"), (None, "a" * 9, 1, "u"), (7, "b" * 30, 3, None), (7, "c" * 30, 4, "w")]
    rows += [(i, "d" * (i % 11), i, "x") for i in range(10, 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, cell string")
    write_shards(docs, f"{tmp_dir}/shards", 40)
    back = spark.read.parquet(f"{tmp_dir}/shards").collect()
    assert Counter(tuple(r)[:4] for r in back) == Counter(rows)
    sizes = Counter()
    for r in back:
        sizes[r["shard"]] += len(r["text"] or "")
    assert max(sizes.values()) <= 40
