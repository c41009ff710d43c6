"""Deal documents into shards of limited size by extendible hashing.

Every document has an address of random-looking bits. A shard holds the
addresses that start with its name. Only a shard above the limit splits, on one
more bit, so a shard that fits keeps its documents when others grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages, broadcast_if_small

#: Bits of an address: 64 from the id, then 64 from the row, which part rows of one id.
ADDRESS_BITS = 128
#: Bits looked at beyond those that an even spread would need.
SPARE_BITS = 3


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of a row's address, as a string of 0 and 1."""
    parts = [F.lpad(F.bin(name), 64, "0") for name in ("id_hash", "row_hash")]
    return F.substring(parts[0] if bits <= 64 else F.concat(*parts), 1, bits)


def _directory(cells: DataFrame, above: int, bits: int, max_bytes: int) -> DataFrame:
    """For each cell, the shortest prefix of its name whose documents fit into a shard.

    ``cells(cell, bytes, docs)`` are names of ``bits`` bits. Prefixes of up to
    ``above`` bits are known not to fit. A cell that is too large itself is left out.
    """
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(above + 1 if above else 0), F.lit(bits))))
    prefixes = prefixes.withColumn("shard", F.expr("substring(cell, 1, depth)"))
    sizes = prefixes.groupBy("depth", "shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
    fitting = sizes.filter((F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1))
    chosen = prefixes.join(fitting, ["depth", "shard"]).groupBy("cell").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("to"))
    return chosen.select("cell", "to.*")


def _with_sizes(docs: DataFrame, kept: Column, id_col: str, text_col: str) -> DataFrame:
    """``kept`` of every row, its text's bytes and the two halves of its address."""
    return docs.select(
        kept,
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(id_col).alias("id_hash"),
        F.xxhash64(F.monotonically_increasing_id(), F.lit(1)).alias("row_hash"),
    )


def _place(stages: Stages, rows: DataFrame, max_bytes: int) -> DataFrame:
    """``rows`` of ``_with_sizes`` with ``shard``, ``depth`` and ``shard_bytes``."""
    # Row numbers depend on how the input was read, so they are drawn once and stored.
    pending = stages.store(rows, "rows")
    total = pending.agg(F.sum("n_bytes")).first()[0] or 0
    above, done = 0, None
    bits = min(64, max(0, math.ceil(math.log2(max(total, 1) / max_bytes))) + SPARE_BITS)
    while True:
        placed = pending.withColumn("cell", _prefix(bits))
        cells = stages.store(placed.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("docs")), f"cells-{bits}")
        directory = stages.store(_directory(cells, above, bits, max_bytes), f"directory-{bits}")
        small = broadcast_if_small(directory)
        found = placed.join(small, "cell").drop("cell", "id_hash", "row_hash")
        done = found if done is None else done.union(found)
        too_large = cells.join(directory, "cell", "left_anti").agg(F.count("*").alias("n"), F.max("bytes").alias("bytes")).first()
        if not too_large["n"]:
            return done
        if bits == ADDRESS_BITS:
            raise RuntimeError("two rows share all bits of their address")
        pending = stages.store(placed.join(small, "cell", "left_anti").drop("cell"), f"rows-{bits}")
        above, bits = bits, min(ADDRESS_BITS, bits + math.ceil(math.log2(too_large["bytes"] / max_bytes)) + SPARE_BITS)


def assign_shards(
    docs: DataFrame, max_bytes: int = 256 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_bytes, shard, depth, shard_bytes)`` for every row of ``docs``.

    Shard names are strings of ``depth`` bits; one shard for everything has the
    empty name. A shard's texts have at most ``max_bytes`` UTF-8 bytes, unless
    it is a single longer document. A null text has no bytes. Rows of one id
    (or none) share a shard unless they alone exceed the limit. Other columns
    are neither read nor returned.
    """
    rows = _with_sizes(docs, F.col(id_col).alias("id"), id_col, text_col)
    placed = _place(Stages(docs.sparkSession, "assign_shards"), rows, max_bytes)
    return placed.select(F.col("id").alias(id_col), "n_bytes", "shard", "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 256 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every row of ``docs`` below ``path``, one folder ``shard=s<bits>`` for each shard.

    Rows are placed as by ``assign_shards``, those without an id and those that
    repeat one included. ``docs`` may not have a column ``shard``.
    """
    rows = _with_sizes(docs, F.struct("*").alias("row"), id_col, text_col)
    placed = _place(Stages(docs.sparkSession, "write_shards"), rows, max_bytes)
    named = placed.select("row.*", F.concat(F.lit("s"), "shard").alias("shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)
