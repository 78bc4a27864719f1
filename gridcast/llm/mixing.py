"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled, laid end to end and cut into blocks of
equal numbers of words.  The mix is a sequence of slots; slot ``i`` has the
golden-ratio point ``i * phi mod 1``, which falls into the share of one source.
The k-th slot of a source takes its k-th block and starts over after the last,
so any stretch of the mix holds the sources close to their shares.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, getcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.positions import bucket_of, bucket_offsets, with_offsets

WORD = r"[^\x20\x09-\x0D]+"
# Slot numbers are split at this power of two so that i * phi mod 1 stays exact in doubles.
SPLIT = 1 << 20


def _golden_point(i: Column) -> Column:
    getcontext().prec = 50
    phi = (Decimal(5).sqrt() - 1) / 2
    low, high = float(phi), float(phi * SPLIT % 1)
    x = (i % SPLIT) * F.lit(low) + F.floor(i / SPLIT) * F.lit(high)
    return x - F.floor(x)


def target_words(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words each gives to the mix.

    Sources take ``weights`` in turn, ordered by name with NULL last, and
    share the sum of all sizes by weight.  A target above ``max_repeats``
    times its source's size is cut to that and the excess shared again.  The
    result is a water level: with sources ordered by limit per weight, those
    whose limit lies under the level give their limit, all others the level
    times their weight.  There is one row per source, so one task orders them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.select(
        "source",
        "source_size",
        F.element_at(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("most"),
    )
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    limit = F.col("most") / F.col("weight")
    return (
        weighed.withColumn("own_level", level)
        .withColumn("level", F.max(F.when(limit > F.col("own_level"), F.col("own_level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 64,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How many words of each document the mix takes; one row per row of ``docs``.

    Returns ``doc_id, source, size, source_size, target, taken``.  ``taken``
    counts repeats; within a source it is ``size`` times one number of passes,
    or one more, except for the document in which the last pass ends.  A
    column ``row_col`` that numbers the rows of ``docs`` is returned as well,
    so that rows can be found again whose ids repeat or are NULL.

    The order within a source follows a hash of the id and of ``seed``, so
    reruns agree.  Word positions come from 1,024 hash buckets per source, so
    no task holds a whole source.  A document without words (or with NULL
    text) has size 0 and gives nothing; a NULL source is a source of its own;
    rows that repeat an id are separate documents.  No document gives more
    than ``max_repeats`` times its size.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
    ).select(
        "*",
        bucket_of("doc_id", seed).alias("bucket"),
    ).checkpoint()

    offsets = bucket_offsets(sized, "source", "size").checkpoint()
    sources = (
        target_words(
            offsets.groupBy(F.col("o_group").alias("source")).agg(F.sum("bucket_size").alias("source_size")), weights, max_repeats
        )
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("wanted", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0))
        .checkpoint()
    )
    targets = sources.select(F.col("source").alias("t_source"), "source_size", "target")
    offsets = offsets.join(targets, F.col("o_group").eqNullSafe(F.col("t_source"))).drop("t_source")
    running = Window.partitionBy("source", "bucket").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "row")
    placed = (
        with_offsets(
            sized.withColumn("upto", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0))), offsets, "source"
        )
        .withColumn("end", F.col("offset") + F.col("upto"))
        .select("row", "doc_id", "source", "size", "source_size", "target", (F.col("end") - F.col("size")).alias("start"), "end")
        .checkpoint()
    )

    takes = _block_takes(spark, sources, max_repeats)
    pieces = placed.where("size > 0").select(
        "row",
        "source",
        "start",
        "end",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"),
    ).select(
        "row",
        "source",
        "block",
        (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)).alias("words"),
    )
    taken = (
        pieces.join(takes, pieces["source"].eqNullSafe(takes["k_source"]) & (pieces["block"] == takes["k_block"]))
        .groupBy("row")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    )
    return placed.join(taken, "row", "left").select(
        *([F.col("row").alias(row_col)] if row_col else []),
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def _block_takes(spark, sources: DataFrame, max_repeats: int, cells: int = 1024, chunk: int = 1 << 16) -> DataFrame:
    """How often the schedule takes each block: ``k_source, k_block, times``.

    Points meet shares in an equi-join on the cells of a grid over [0, 1).
    A slot's rank within its source is its place in its chunk of slots plus
    the source's slots in earlier chunks, so a large source spans many tasks.
    """
    total = sources.agg(F.sum("wanted")).first()[0] or 0.0
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    high = F.sum("wanted").over(by_name) / F.lit(total or 1.0)
    shares = (
        sources.where("wanted > 0")
        .select("source", "blocks", high.alias("high"))
        .withColumn("low", F.coalesce(F.lag("high").over(by_name), F.lit(0.0)))
        .withColumn("high", F.when(F.col("high") >= F.max("high").over(Window.partitionBy()), F.lit(2.0)).otherwise(F.col("high")))
        .select(
            F.col("source").alias("k_source"),
            "blocks",
            "low",
            "high",
            F.explode(
                F.sequence(F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1).cast("long")))
            ).alias("cell"),
        )
    )
    point = _golden_point(F.col("id"))
    slots = (
        spark.range(round(total))
        .select("id", F.floor(F.col("id") / chunk).alias("chunk"), point.alias("x"))
        .withColumn("cell", F.floor(F.col("x") * cells))
        .join(shares, "cell")
        .where((F.col("x") >= F.col("low")) & (F.col("x") < F.col("high")))
        .select("id", "chunk", "k_source", "blocks")
    )
    before = Window.partitionBy("k_source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slots.groupBy("k_source", "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("k_source").alias("e_source"), F.col("chunk").alias("e_chunk"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    place = F.row_number().over(Window.partitionBy("k_source", "chunk").orderBy("id")) - 1
    return (
        slots.withColumn("place", place)
        .join(earlier, F.col("k_source").eqNullSafe(F.col("e_source")) & (F.col("chunk") == F.col("e_chunk")))
        .withColumn("rank", F.col("place") + F.col("earlier"))
        .where(F.col("rank") < F.col("blocks") * max_repeats)
        .groupBy("k_source", (F.col("rank") % F.col("blocks")).alias("k_block"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
