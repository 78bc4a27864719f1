from pyspark.sql import functions as F

from gridcast.sources.tables import EVERY_SEASON, Workspace, current_runs, new_run_id


def test_current_table_takes_the_latest_run_of_each_season(spark, scratch):
    first = Workspace(spark, scratch.root, "20270101T000000-a")
    first.write(spark.createDataFrame([(2023, "old"), (2024, "old")], "season bigint, v string"), "t", ("season",))
    second = Workspace(spark, scratch.root, "20270101T000001-b")
    second.write(spark.createDataFrame([(2024, "new")], "season bigint, v string"), "t", ("season",))
    got = sorted(tuple(r) for r in second.read_current("t").select("season", "v").collect())
    assert got == [(2023, "old"), (2024, "new")]


def test_a_restarted_run_skips_tables_it_already_completed(spark, scratch):
    ws = Workspace(spark, scratch.root, new_run_id())
    ws.write(spark.createDataFrame([(1,)], "x int"), "done")
    again = Workspace(spark, scratch.root, ws.run_id)
    assert again.is_complete("done")
    kept = again.write(spark.createDataFrame([(2,)], "x int"), "done")
    assert [r["x"] for r in kept.collect()] == [1]
    assert kept.where(F.col("x") == 1).count() == 1


def test_current_table_prunes_superseded_runs_at_the_scan(spark, scratch):
    first = Workspace(spark, scratch.root, "20270101T000000-a")
    first.write(spark.createDataFrame([(2023, "old"), (2024, "old")], "season bigint, v string"), "t", ("season",))
    second = Workspace(spark, scratch.root, "20270101T000001-b")
    second.write(spark.createDataFrame([(2024, "new"), (None, "null season")], "season bigint, v string"), "t", ("season",))
    current = second.read_current("t")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = current._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters" in plan and "20270101T000001-b" in plan
    assert "Exchange" not in plan
    got = sorted((tuple(r) for r in current.select("season", "v").collect()), key=str)
    assert got == sorted([(2023, "old"), (2024, "new"), (None, "null season")], key=str)


def test_the_latest_covering_run_is_current_for_each_season():
    commits = [("c", False, ["2023", None]), ("a", True, []), ("b", False, ["2023", "2024"])]
    assert current_runs(commits) == ("a", {"2023": "c", "2024": "b", None: "c"})
    assert current_runs([*commits, ("d", True, [])]) == ("d", {})


def test_a_season_found_empty_is_empty_and_an_unfinished_run_does_not_count(spark, scratch):
    schema = "season bigint, v string"
    Workspace(spark, scratch.root, "a").write(
        spark.createDataFrame([(2023, "old"), (2024, "old"), (None, "old")], schema), "t", ("season",), EVERY_SEASON
    )
    spark.createDataFrame([(2023, "half written")], schema).write.partitionBy("season").parquet(f"{scratch.root}/t/run=b")
    emptied = Workspace(spark, scratch.root, "c")
    assert emptied.write(spark.createDataFrame([], schema), "t", ("season",), covers=[2024]).count() == 0
    got = {tuple(r) for r in emptied.read_current("t").select("season", "v").collect()}
    assert got == {(2023, "old"), (None, "old")}
    Workspace(spark, scratch.root, "d").write(spark.createDataFrame([], schema), "t", ("season",), EVERY_SEASON)
    assert emptied.read_current("t").count() == 0


def test_a_table_without_seasons_is_replaced_whole(spark, scratch):
    for run, value in (("a", 1), ("b", 2)):
        Workspace(spark, scratch.root, run).write(spark.createDataFrame([(value,)], "x int"), "plain")
    assert [r["x"] for r in scratch.read_current("plain").collect()] == [2]


def test_run_ids_made_at_once_differ_and_sort_by_time():
    ids = [new_run_id() for _ in range(50)]
    assert len(set(ids)) == 50 and [i.split("-")[0] for i in ids] == sorted(i.split("-")[0] for i in ids)
