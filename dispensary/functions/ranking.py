"""Top-k helpers.

Per-group top-k is ``row_number() <= k`` over a window, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle: each map task keeps at most k
rows per group, so a hot group (one store holding a third of all rows) ships k
rows per task instead of all of its rows. A global top-k is ``orderBy().limit()``,
planned as ``TakeOrderedAndProject``; the rank is then numbered over k rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows within each group by ``order_cols``; keep the first k (all when k is None)."""
    if k is None:
        return rank_all(df, group_cols, order_cols, rank_col)
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
             rank_col: str = "rank") -> DataFrame:
    """Number every row within its group, without putting a large group in one task."""
    return running_total(df, group_cols, order_cols, F.lit(1), rank_col) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def running_total(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], value: Column,
                  out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the group's rows up to this one, in a total order.

    The rows are range-partitioned on (group, order), which splits a hot group
    over several partitions; each partition sums its own rows per group, the
    per-(partition, group) totals (small) give each piece its offset, and the
    offsets are added back. The partitioned rows are checkpointed first so
    every branch sees the same partitioning.
    """
    from dispensary.sources.snapshot import checkpoint_cut

    spread = df.withColumn("_value", value.cast("long")) \
        .repartitionByRange(*[F.col(c) for c in group_cols], *order_cols) \
        .withColumn("_part", F.spark_partition_id())
    spread = checkpoint_cut(spread)
    keys = ["_part", *group_cols]
    local = spread.withColumn("_local", F.sum("_value").over(
        Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)))
    totals = spread.groupBy(*keys).agg(F.sum("_value").alias("_n"))
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    if not group_cols:  # one row for each partition
        offsets = F.broadcast(offsets)
    cond = None
    for c in keys:
        eq = local[c].eqNullSafe(offsets[c])
        cond = eq if cond is None else cond & eq
    joined = local.join(offsets, cond).select(local["*"], offsets["_offset"])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_part", "_value", "_local", "_offset")


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of ``df`` by ``order_cols``, numbered from 1."""
    head = df.orderBy(*order_cols).limit(k)
    # The window below sees at most k rows: the limit has already run.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
