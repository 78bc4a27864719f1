import datetime as dt

from pyspark.sql import functions as F

from gridcast.operators.versions import conflicting_keys, latest_versions, resolve_versions

T0 = dt.datetime(2023, 9, 10, 12, 0, 0)
T1 = dt.datetime(2023, 9, 20, 12, 0, 0)
SCHEMA = "k string, v double, note string, updated_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_version_wins_and_copies_count_once(spark):
    df = _rows(spark, [
        ("a", 1.0, "x", T0), ("a", 2.0, "x", T1), ("a", 2.0, "x", T1),
        ("b", float("nan"), None, T0), ("b", float("nan"), None, T0),
    ])
    got = {r["k"]: r for r in latest_versions(df, ["k"]).collect()}
    assert got["a"]["v"] == 2.0
    assert got["b"]["note"] is None
    assert len(got) == 2


def test_tied_different_versions_are_left_out_and_reported(spark):
    df = _rows(spark, [("a", 1.0, "x", T1), ("a", 2.0, "x", T1), ("a", 0.0, "old", T0), ("b", 1.0, "y", T0)])
    resolved = resolve_versions(df, ["k"])
    assert [r["k"] for r in latest_versions(df, ["k"]).collect()] == ["b"]
    conflicts = conflicting_keys(resolved, ["k"]).collect()
    assert [(r["k"], r["conflict_version"]) for r in conflicts] == [("a", T1)]


def test_laws_rows_come_from_the_input_keys_are_unique_and_resolving_is_idempotent(spark):
    df = _rows(spark, [
        ("a", 1.0, "x", T0), ("a", 3.0, "y", T1), ("b", 5.0, None, T0), ("c", 1.0, "p", T1), ("c", 1.0, "q", T1),
    ])
    once = latest_versions(df, ["k"])
    twice = latest_versions(once, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.exceptAll(df).count() == 0
    assert once.groupBy("k").count().where(F.col("count") > 1).count() == 0


def test_without_a_version_column_any_two_different_rows_conflict(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 2.0)], "k string, v double")
    assert [r["k"] for r in latest_versions(df, ["k"], version_col=None).collect()] == ["a"]


def test_a_hot_key_is_reduced_before_the_shuffle(spark):
    df = spark.range(0, 3000).select(
        F.lit("hot").alias("k"), F.col("id").cast("double").alias("v"), F.lit("n").alias("note"),
        (F.lit(T0).cast("timestamp") + F.make_interval(secs=F.col("id").cast("int"))).alias("updated_at"),
    )
    plan = latest_versions(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "partial_min" in plan
    assert latest_versions(df, ["k"]).first()["v"] == 2999.0
