"""Positions and order statistics that stay distributed when one group is huge.

A window partitioned by a group key sends the whole group through one task.
These helpers instead range-partition on (group, order) keys, so a group that
holds a third of all rows is split across many tasks, and stitch the pieces
together with a tiny per-partition count table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import shuffle_partitions


def ordinal_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    name: str = "ordinal",
    start: int = 0,
    partitions: int | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add ``name``: the row's position within its group in ``order_cols`` order.

    Positions count from ``start``.  ``order_cols`` should make the order total
    within a group (ties get distinct, arbitrary positions).

    With ``block`` -- a column that never decreases along the order, such as
    ``line_no div 65536`` -- rows are numbered by a window over each (group,
    block) and shifted by the row counts of the group's earlier blocks, taken
    from a small count table.  Every step is deterministic, and no task holds
    more than one block, however large a group is.

    Without it, rows are range-partitioned on (group, order), persisted so
    that both uses read one layout, numbered by position inside each
    partition, and shifted by the counts of earlier partitions.
    """
    if block is not None:
        return _ordinal_by_block(df, group_cols, order_cols, name, start, block)
    p = partitions or shuffle_partitions(df.sparkSession)
    keys = [*group_cols, *order_cols]
    laid = (
        df.repartitionByRange(p, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    stats = laid.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    offsets = _offsets(stats, group_cols, "_part").select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        "_first",
        "_before",
    )
    cond = laid["_part"] == offsets["_o_part"]
    for c in group_cols:
        cond = cond & laid[c].eqNullSafe(offsets[f"_o_{c}"])
    out = laid.join(offsets, cond).withColumn(
        name, (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(start)).cast("bigint")
    )
    return out.drop("_part", "_pos", "_first", "_before", "_o_part", *[f"_o_{c}" for c in group_cols])


def _offsets(stats: DataFrame, group_cols: list[str], piece: str) -> DataFrame:
    """Rows of the same group in earlier pieces: a running sum over a small count table."""
    earlier = Window.partitionBy(*group_cols).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def _ordinal_by_block(df, group_cols, order_cols, name, start, block):
    blocked = df.withColumn("_block", block)
    within = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    numbered = blocked.withColumn("_in", F.row_number().over(within) - 1)
    stats = blocked.groupBy(*group_cols, "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(stats, group_cols, "_block").select(
        *[F.col(c).alias(f"_o_{c}") for c in group_cols], F.col("_block").alias("_o_block"), "_before"
    )
    cond = numbered["_block"] == offsets["_o_block"]
    for c in group_cols:
        cond = cond & numbered[c].eqNullSafe(offsets[f"_o_{c}"])
    out = numbered.join(offsets, cond).withColumn(
        name, (F.col("_before") + F.col("_in") + F.lit(start)).cast("bigint")
    )
    return out.drop("_block", "_in", "_before", "_o_block", *[f"_o_{c}" for c in group_cols])


def line_block(col: str = "line_no", size: int = 65536) -> Column:
    """Blocks of ``size`` consecutive line numbers, for ``ordinal_within``."""
    return F.floor(F.col(col) / F.lit(size)).cast("bigint")


def lower_median_by(df: DataFrame, group_cols: list[str], value: str, name: str) -> DataFrame:
    """Lower median of an integral ``value`` per group: the value at position ceil(n / 2).

    Values are first counted per (group, value), a partial aggregate, so the
    cumulative scan runs over distinct values only.
    """
    hist = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*group_cols)
    w_cum = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        hist.withColumn("_total", F.sum("_c").over(w_all))
        .withColumn("_cum", F.sum("_c").over(w_cum))
        .withColumn("_target", F.ceil(F.col("_total") / F.lit(2)))
    )
    hit = ranked.where((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_c") < F.col("_target")))
    return hit.select(*group_cols, F.col(value).alias(name))
