"""Comparing rows that share a key, with no more than two blocks of rows in a task's hands."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.storage import stored

BLOCK_ROWS = 1024
# Rows of a large key that every one of its blocks gets.
PIVOTS = 8


def _runs(batches: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each value of ``names``, from batches sorted by them."""
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[names].to_numpy(dtype=np.int64)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for a, b in zip(starts, starts[1:]):
            key = tuple(keys[a])
            if held and key != last:
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held.append(batch.iloc[a:b])
            last = key
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)


Compare = Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame | None]


def _large_keys(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` with more than one block of rows, and how many blocks they need."""
    sizes = rows.groupBy(F.col(key).alias("large_key")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    return stored(sizes.where("blocks > 1"), "large_keys")


def _compared(spread: DataFrame, key: str, compare: Compare, schema: str) -> DataFrame:
    """``compare`` on every group of ``key, i, j``: rows of block i with rows of block j."""

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for run in _runs(batches, [key, "i", "j"]):
            if len(run) < 2:
                continue
            block, i, j = run["block"].to_numpy(), run["i"].iat[0], run["j"].iat[0]
            left = np.flatnonzero(block == i)
            out = compare(run, left, left if i == j else np.flatnonzero(block == j))
            if out is not None and len(out):
                found.append(out)
                size += len(out)
            if size > 20_000:
                yield pd.concat(found, ignore_index=True)
                found, size = [], 0
        if found:
            yield pd.concat(found, ignore_index=True)

    return spread.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j").mapInPandas(groups, schema)


def _in_pairs(rows: DataFrame, others: Column) -> DataFrame:
    """Each row of ``rows`` (with its ``block``) once for every block in ``others`` that it meets."""
    pairs = F.transform(others, lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    return rows.withColumn("pair", F.explode(pairs)).withColumns({"i": F.col("pair.i"), "j": F.col("pair.j")}).drop("pair")


def compare_within(rows: DataFrame, key: str, compare: Compare, schema: str, id_col: str = "id") -> DataFrame:
    """``compare`` applied so that every two rows with equal ``key`` (a long) meet exactly once.

    ``compare(rows, left, right)`` gets the rows of one or two blocks and has
    to compare the places ``left`` with the places ``right``; when both are
    the same array, each pair once.  A key with more than ``BLOCK_ROWS`` rows
    is split into blocks by a hash of the id, and every two blocks are a
    group of their own, so a hot key spreads over many tasks.
    """
    blocked = rows.join(_large_keys(rows, key), F.col(key) == F.col("large_key"), "left").withColumn(
        "block", F.coalesce(F.pmod(F.xxhash64(id_col), F.col("blocks")).cast("int"), F.lit(0))
    )
    spread = _in_pairs(blocked, F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    return _compared(spread.select(*rows.columns, "block", "i", "j"), key, compare, schema)


def connect_within(rows: DataFrame, key: str, compare: Compare, keys: DataFrame | None = None) -> DataFrame:
    """Links ``id, root`` that connect all rows which comparing every two rows with equal ``key`` would connect.

    ``compare`` is as in :func:`compare_within` and returns ``id, root``.  The
    blocks of a large key are first compared each with itself and with a few
    rows that all blocks get.  That connects most of a family of similar rows
    in one pass.  Rows outside the key's largest component then meet all
    others; rows inside it need not meet again.  So the rows sent grow in
    proportion to a family, not with its square.

    ``keys`` may give the columns ``key`` and ``id`` of ``rows`` from a cheaper source.
    """
    schema = "id long, root long"
    keys = (rows if keys is None else keys).select(key, "id")
    large = _large_keys(keys, key)
    hashed = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    if large.isEmpty():
        whole = rows.withColumns({c: F.lit(0) for c in ("block", "i", "j")})
        return _compared(whole, key, compare, schema)

    in_large = keys.join(large, F.col(key) == F.col("large_key"))
    order = Window.partitionBy("large_key").orderBy(F.xxhash64("id", F.lit(1)), "id")
    pivots = in_large.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS).select(F.col("large_key").alias("p_key"), F.col("id").alias("p_id")).distinct()
    blocks = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).when(F.col("p_id").isNull(), F.array(hashed(F.col("blocks")))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = (
        rows.join(large, F.col(key) == F.col("large_key"), "left")
        .join(stored(pivots, "pivot_rows"), (F.col(key) == F.col("p_key")) & (F.col("id") == F.col("p_id")), "left")
        .withColumn("block", F.explode(blocks))
        .select(*rows.columns, "block", F.col("block").alias("i"), F.col("block").alias("j"))
    )
    known = stored(connected_components(stored(_compared(first, key, compare, schema), "first_links")).toDF("id", "root"), "first_components")

    parts = in_large.join(known, "id", "left").select("large_key", "id", F.coalesce("root", "id").alias("root"))
    sizes = parts.groupBy("large_key", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = (
        sizes.groupBy(F.col("large_key").alias("l_key"))
        .agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"))
        .where("n > most.n")
        .select("l_key", F.col("most.root").alias("inner"), F.ceil((F.col("n") - F.col("most.n")) / BLOCK_ROWS).cast("int").alias("outside"), F.ceil(F.col("most.n") / BLOCK_ROWS).cast("int").alias("inside"))
    )
    # Blocks outside the largest component have the lower numbers, and every pair of blocks has one of them.
    is_outside = F.col("root") != F.col("inner")
    sides = stored(
        parts.join(largest, F.col("large_key") == F.col("l_key"))
        .select(
            F.col("large_key").alias("s_key"),
            F.col("id").alias("s_id"),
            F.when(is_outside, hashed(F.col("outside"))).otherwise(F.col("outside") + hashed(F.col("inside"))).alias("block"),
            F.when(is_outside, F.col("outside") + F.col("inside")).otherwise(F.col("outside")).alias("others"),
        )
        .distinct(),
        "unconnected_rows",
    )
    left = rows.join(sides, (F.col(key) == F.col("s_key")) & (F.col("id") == F.col("s_id")))
    spread = _in_pairs(left, F.sequence(F.lit(0), F.col("others") - 1)).select(*rows.columns, "block", "i", "j")
    return known.union(_compared(spread, key, compare, schema))
