"""Exact deduplication against everything seen so far, as a stream with state on disk.

The state has one small entry for each distinct text: its digest, the largest
document id, the file that document lies in, and the number of copies. It
never expires. Digests only propose copies; the full texts of every proposed
group are then compared.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import Stages, broadcast_if_small

_STATE = "spark.sql.streaming.stateStore."
_ON_DISK = {
    _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every state partition reserves megabytes, however little it holds.
    _STATE + "rocksdb.allowFAllocate": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in _ON_DISK}
    for key, value in _ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def update_groups(arrivals: DataFrame, state_dir: str) -> DataFrame:
    """Add a stream of ``(digest, id, file)`` to the state; return ``(digest, keeper, size)``.

    Everything that has arrived is read, then the stream stops. The next call
    with the same folder goes on from there. ``keeper`` is the ``(id, file)`` of
    the largest id. Each micro-batch writes the groups it changed; a replayed
    batch replaces its own folder.
    """
    spark = arrivals.sparkSession
    groups = arrivals.groupBy("digest").agg(F.max(F.struct("id", "file")).alias("keeper"), F.count("*").alias("size"))
    changed = f"{state_dir}/groups"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changed}/batch={batch_id}")

    with _state_on_disk(spark):
        stream = groups.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
        stream.option("checkpointLocation", f"{state_dir}/checkpoint").start().awaitTermination()
    written = spark.read.schema(groups.schema).parquet(f"{changed}/batch=*")
    latest = written.groupBy("digest").agg(F.max(F.struct("size", "keeper")).alias("last"))
    return latest.select("digest", "last.keeper", "last.size")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Column | None = None
) -> DataFrame:
    """``(id, text_sha256, keep_id, group_size, kept)`` for every row of ``docs``.

    Texts are equal if their bytes are; null counts as empty. Of equal texts
    the row with the largest id stays (null is the smallest). Rows that repeat
    both id and text are one document: they share ``kept``. Other columns are
    neither read nor returned. ``digest`` replaces SHA-256 as the state's key.
    """
    stages = Stages(docs.sparkSession, "exact_copies")
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.sha2(text, 256)) if digest is None else digest
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), key.alias("digest"))
    arrived = stages.store(
        docs.select(
            key.alias("digest"), F.col(id_col).alias("id"), F.input_file_name().alias("file"), F.sha2(text, 256).alias("text_sha256")
        ),
        "arrivals",
    )
    stream = docs.sparkSession.readStream.schema(arrived.schema).parquet(f"{stages.folder}/arrivals")
    groups = stages.store(update_groups(stream.drop("text_sha256"), f"{stages.folder}/state"), "latest")

    repeated = broadcast_if_small(groups.filter("size > 1").select("digest"))
    texts = rows.join(repeated, "digest", "left_semi").groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
    clashes = stages.store(texts.filter("a <> b").select("digest"), "clashes")
    found = arrived.join(groups, "digest").select("id", "text_sha256", F.col("keeper.id").alias("keep_id"), "size", "digest")
    if not clashes.isEmpty():
        mixed = rows.join(clashes, "digest", "left_semi").withColumn("text_sha256", F.sha2("text", 256))
        by_text = mixed.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
        apart = mixed.join(by_text, "text").select("id", "text_sha256", "keep_id", "size", "digest")
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.select(
        F.col("id").alias(id_col), "text_sha256", "keep_id", F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )
