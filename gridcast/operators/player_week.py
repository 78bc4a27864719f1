"""The scored player-week table: checked many-to-one join of stat lines to season rosters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.ranking import rank_sorted

PLAYER_KEY = ["player_id", "season"]
PLAYER_ATTRIBUTES = ["name", "position", "team", "bye_week"]


def enrich_many_to_one(
    facts: DataFrame,
    dim: DataFrame,
    key: Sequence[str] = PLAYER_KEY,
    attributes: Sequence[str] = PLAYER_ATTRIBUTES,
) -> DataFrame:
    """Every fact row with the attributes of the dimension row of the same key, or NULLs.

    The dimension must have one row per key (check with ``duplicate_keys``).
    The join is left outer on the full key; adaptive execution splits a
    skewed fact key and broadcasts the dimension when it turns out small.
    """
    return facts.join(dim.select(*key, *attributes), list(key), "left")


def mark_orphans(enriched: DataFrame, name_col: str = "name") -> DataFrame:
    """Adds ``_orphan``: the row found no dimension row with a non-NULL name."""
    return enriched.withColumn("_orphan", F.col(name_col).isNull())


def orphan_report(marked: DataFrame, key: Sequence[str] = PLAYER_KEY) -> DataFrame:
    """Distinct orphan keys with the number of fact rows each one holds."""
    return (
        marked.where(F.col("_orphan"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def sort_player_week(df: DataFrame) -> DataFrame:
    """Rows with ``sort_position``: 1-based place by season, week, player_id ascending, NULLs last.

    The total order is computed with a global sort (range-partitioned, so it
    scales) and numbered from per-task offsets without a second shuffle.
    """
    ordered = df.orderBy(
        F.col("season").asc_nulls_last(), F.col("week").asc_nulls_last(), F.col("player_id").asc_nulls_last()
    )
    return rank_sorted(ordered, name="_rank").withColumn("sort_position", (F.col("_rank") + 1).cast("bigint")).drop(
        "_rank"
    )
