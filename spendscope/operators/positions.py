"""Global row positions in a sort order, without a one-task window.

``row_number()`` over a window with no partition (or with a hot partition
key) ranks every row in one task. Here the rows are range-sorted across
tasks instead, the sorted rows are written to the checkpoint folder (which
fixes each task's rows, so the two passes below agree even if tasks rerun),
and each row's position is the number of rows in earlier tasks plus its
index inside its own task. Both come from ``monotonically_increasing_id``,
which holds the task index above bit 33 and the row index below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.sources import store

_PARTITION_SHIFT = 33


def with_positions(df: DataFrame, order: list, name: str = "_gpos") -> DataFrame:
    """``df`` plus column ``name``: the 0-based position of each row in
    ``order``. Rows equal in ``order`` get distinct, arbitrary positions."""
    spark = df.sparkSession
    store.ensure_checkpoint_dir(spark)
    ordered = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, "_tie")
        .withColumn("_mid", F.monotonically_increasing_id())
        .drop("_tie")
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    sizes = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the sorted rows: a proven bound for the broadcast.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))
    return (
        ordered.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + index)
        .drop("_pid", "_off", "_mid")
    )


def positions_within(df: DataFrame, group: list[str], order: list, name: str) -> DataFrame:
    """``df`` plus column ``name``: the 0-based position of each row in
    ``order`` within its ``group``, for groups of any size.

    The first position of each group is an aggregation joined back; a hot
    group is a skewed join key, which adaptive execution splits.
    """
    placed = with_positions(df, [*group, *order])
    first = placed.groupBy(*group).agg(F.min("_gpos").alias("_first"))
    keys = [f"_group{i}" for i in range(len(group))]
    first = first.select(*[F.col(g).alias(k) for g, k in zip(group, keys)], "_first")
    # NULL is a group of its own, as in a window partition.
    same = [placed[g].eqNullSafe(first[k]) for g, k in zip(group, keys)]
    return (
        placed.join(first, same, "inner")
        .withColumn(name, F.col("_gpos") - F.col("_first"))
        .drop("_gpos", "_first", *keys)
    )
