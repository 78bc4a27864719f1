"""Rows of a group laid end to end, without a task that holds the whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def bucket_of(id_col: str, seed: int, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(buckets))


def bucket_offsets(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Per ``group`` and ``bucket``: the ``size`` in the bucket and in the buckets before it, and the group's total.

    Returns ``o_group, o_bucket, bucket_size, offset, total``.  A group has at
    most as many rows here as there are buckets, whatever its number of rows.
    """
    same = Window.partitionBy("o_group")
    return (
        rows.groupBy(F.col(group).alias("o_group"), F.col("bucket").alias("o_bucket"))
        .agg(F.sum(size).alias("bucket_size"))
        .select(
            "*",
            F.coalesce(
                F.sum("bucket_size").over(same.orderBy("o_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("offset"),
            F.sum("bucket_size").over(same).alias("total"),
        )
    )


def with_offsets(rows: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    match = rows[group].eqNullSafe(offsets["o_group"]) & (rows["bucket"] == offsets["o_bucket"])
    return rows.join(offsets, match).drop("o_group", "o_bucket")
