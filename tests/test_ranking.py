from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.operators.ranking import rank_sorted


def test_ranks_are_exact_when_groups_span_many_tasks(spark):
    # Enough rows that the sort's shuffle is read by several tasks, with one
    # group holding most rows and many repeated values.
    n = 6_000_000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 7, F.lit("big")).otherwise((F.col("id") % 10).cast("string")).alias("g"),
        F.round(F.rand(1) * 1000, 1).alias("v"),
    ).persist()
    df.count()
    ranked = rank_sorted(df.orderBy("g", "v"), ["g"])
    sizes = {r["g"]: r["count"] for r in df.groupBy("g").count().collect()}
    got = {
        r["g"]: (r["lo"], r["hi"], r["n"], r["distinct_ranks"])
        for r in ranked.groupBy("g")
        .agg(
            F.min("_rank").alias("lo"),
            F.max("_rank").alias("hi"),
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("_rank").alias("distinct_ranks"),
        )
        .collect()
    }
    assert got == {g: (0, c - 1, c, c) for g, c in sizes.items()}
    previous = F.lag("v").over(Window.partitionBy("g").orderBy("_rank"))
    assert ranked.withColumn("_prev", previous).where(F.col("_prev") > F.col("v")).count() == 0
    df.unpersist()


def test_global_ranks_without_groups(spark):
    df = spark.range(200_000).select(((F.col("id") * 31) % 200_000).alias("x"))
    ranked = rank_sorted(df.orderBy("x"))
    assert ranked.where(F.col("_rank") != F.col("x")).count() == 0
