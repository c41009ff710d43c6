"""Dense 0-based ids in a total order, without a single-task window.

``row_number() over (order by ...)`` with no partition runs in one task. Here
the rows are range-partitioned on the order, sorted within each partition and
numbered by ``monotonically_increasing_id`` (partition index in the upper bits,
row index in the lower 33). The numbered rows are checkpointed once, so the
per-partition counts and the final ids come from the same partitions (range
boundaries are sampled, and two separate plans would sample separately). Each
partition's row count gives its offset; only those counts, one row per
partition, are combined in one task and broadcast. The order columns must
identify a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

_ROW_BITS = 33
#: Blocks whose first row numbers every task may get (a path and three numbers each).
BROADCAST_BLOCKS = 1_000_000


def number_as_read(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col``: the row's 0-based position in ``df`` as it stands, partition after partition.

    Rows are computed and checkpointed once, and none is moved.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = (
        df.withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright("_mid", _ROW_BITS))
    )
    counts = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        rows.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, F.col("_offset") + F.col("_mid") - F.shiftleft("_pid", _ROW_BITS))
        .drop("_mid", "_pid", "_offset")
    )


def number_in_order(df: DataFrame, order_by: list[str], id_col: str = "sid",
                    partition_by: str | list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: the row's 0-based position when ``df`` is sorted by ``order_by``.

    With ``partition_by`` the ids restart at 0 for each group (which must be a
    prefix of ``order_by``), as line numbers restart in each file.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_as_read(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by), id_col)
    if partition_by is None:
        return numbered
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    firsts = numbered.groupBy(*keys).agg(F.min(id_col).alias("_first"))
    return numbered.join(firsts, keys).withColumn(id_col, F.col(id_col) - F.col("_first")).drop("_first")


def number_by_blocks(df: DataFrame, file_col: str, start_col: str, id_col: str = "line_no", total_col: str | None = None,
                     broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """Add ``id_col``: the row's 0-based position in its file, without moving or sorting rows.

    ``df`` is a fresh file scan; ``file_col`` and ``start_col`` name the block
    each row was read from. One task reads a block from start to end, so a
    row's number is its place in the block plus the rows of the file's earlier
    blocks. Only one row a block is shuffled. ``total_col`` adds the position
    among the rows of all files, in the order of their paths.

    The rows are checkpointed first: a second scan could be cut into other
    blocks. Beyond ``broadcast_blocks`` blocks, their numbers are joined by a
    shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    block = [file_col, start_col]
    rows = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).checkpoint(eager=True)
    wanted = {id_col: Window.partitionBy(file_col).orderBy(start_col)}
    if total_col:
        wanted[total_col] = Window.orderBy(*block)
    shifts = blocks.select(*block, *(
        (F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_first")).alias(f"_shift_{name}")
        for name, order in wanted.items()
    ))
    if blocks.count() <= broadcast_blocks:
        shifts = F.broadcast(shifts)
    numbered = rows.join(shifts, block)
    return numbered.select(*df.columns, *((F.col("_mid") + F.col(f"_shift_{name}")).alias(name) for name in wanted))
