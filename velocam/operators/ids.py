"""Dense, ordered row numbers that do not depend on partitioning.

A global ``row_number()`` would run in a single task, and
``monotonically_increasing_id()`` alone leaves gaps. Instead the rows are
range-partitioned and sorted on the full key (a hot key spreads over many
partitions because the key includes the time), each row records its
partition and its index inside it, and the result is checkpointed so the
sampled range boundaries stay fixed. Counting rows per partition then
gives a table with one row per partition (and window), whose running sums
are broadcast as offsets: ``position = offset + local index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocam.session import checkpoint_root


def _local_index() -> Column:
    part = F.spark_partition_id().cast("long")
    return F.monotonically_increasing_id() - F.shiftleft(part, 33)


def freeze_sorted(df: DataFrame, order: list[str], dealt: bool = False) -> DataFrame:
    """Sort ``df`` globally, tag each row with ``_part`` and ``_local``, checkpoint.

    The checkpoint goes to the session's shared checkpoint folder, so the
    frozen rows survive the loss of any executor. With ``dealt`` the partitions of ``df``
    hold ascending ranges of ``order`` already, and no row is moved.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.sortWithinPartitions(*order) if dealt else df.orderBy(*order)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"), _local_index().alias("_local"))
    return tagged.checkpoint(eager=True)


def positions(
    frozen: DataFrame,
    name: str,
    restart_by: list[str] | None = None,
    where: Column | None = None,
    base: int = 0,
) -> DataFrame:
    """Number the rows of a frozen frame densely in its sort order.

    ``restart_by`` restarts numbering at ``base`` for each value of those
    (leading) sort columns; ``where`` numbers only the rows it keeps.
    Returns the kept rows with ``name`` added and the helper columns
    ``_part`` and ``_local`` removed.
    """
    restart_by = restart_by or []
    rows = frozen
    if where is not None:
        rows = frozen.where(where).withColumn("_local", _local_index())
    keys = ["_part", *restart_by]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    # The counts hold one row per partition (and restart value), so this
    # running sum stays small even without restart columns to partition by.
    before = Window.partitionBy(*restart_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition and restart value: bounded by the partition count
    # plus the number of restart values.
    numbered = rows.join(F.broadcast(offsets), keys, "inner")
    pos = F.lit(base) + F.col("_offset") + F.col("_local") - F.col("_first")
    return numbered.withColumn(name, pos.cast("long")).drop("_part", "_local", "_first", "_offset")
