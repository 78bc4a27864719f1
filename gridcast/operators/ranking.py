"""Exact ranks of a globally sorted DataFrame without a second shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_sorted(ordered: DataFrame, group: Sequence[str] = (), name: str = "_rank") -> DataFrame:
    """``ordered`` with ``name``: the 0-based place of each row within its ``group``.

    ``ordered`` must come straight from ``orderBy(*group, ...)``: the sort
    range-partitions the rows, so a large group spans many tasks and each
    task holds its rows in order.  A row's place inside its task is its
    ``monotonically_increasing_id`` less the first id of its group in that
    task; the rows every earlier task holds for the group are added as an
    offset.  Only the table of (task, group) sizes is aggregated, and it is
    broadcast (its size is bounded by tasks x groups), so the rows are
    shuffled once, by the sort.  Group values must not be NULL.

    Task numbers and ids are only meaningful for one evaluation of the sort:
    a second one may place rows differently (the range bounds come from a
    sample, and adaptive execution may coalesce the shuffle differently for
    each reader).  The tagged rows are therefore checkpointed to the shared
    checkpoint folder once, and sizes and ranks are both read from that copy;
    a lost executor then rereads the copy instead of re-sorting.
    """
    group = list(group)
    tagged = (
        ordered.withColumn("_task", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = tagged.groupBy("_task", *group).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    earlier = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy("_task")
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_task", *group, "_first", "_offset")
    return (
        tagged.join(F.broadcast(offsets), ["_task", *group])
        .withColumn(name, F.col("_offset") + F.col("_id") - F.col("_first"))
        .drop("_task", "_id", "_first", "_offset")
    )
