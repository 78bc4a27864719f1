from pyspark.sql import functions as F

from gridcast.operators import stats
from gridcast.plans.common import feed
from gridcast.plans.incremental import merge_published, upsert_player_week
from gridcast.plans.ingest import ingest_players, player_week_from
from gridcast.sources.tables import Workspace, new_run_id
from tests.conftest import as_bag, data_dir

CUT = "2022-01-01 00:00:00"
MID = "2023-06-01 00:00:00"


def _store(spark, scratch, raw, players):
    store = Workspace(spark, f"{scratch.root}/store-{new_run_id()}")
    before = raw.where(F.col("updated_at") < F.to_timestamp(F.lit(CUT)))
    player_week_from(store, stats.weekly_stats(before), players)
    return store


def _merge(spark, store, raw, batch, players):
    return merge_published(Workspace(spark, store.root, new_run_id()), "player_week", raw, batch, players)


def test_merging_twice_or_in_pieces_gives_the_same_table(spark, scratch):
    folder = data_dir("odd")
    raw = feed(spark, folder, "player_stat_feed")
    players = ingest_players(spark, folder, scratch)
    after = raw.where(F.col("updated_at") >= F.to_timestamp(F.lit(CUT)))

    whole = _store(spark, scratch, raw, players)
    once = as_bag(_merge(spark, whole, raw, after, players).collect())
    twice = as_bag(_merge(spark, whole, raw, after, players).collect())
    assert once == twice

    pieces = _store(spark, scratch, raw, players)
    early = after.where(F.col("updated_at") < F.to_timestamp(F.lit(MID)))
    late = after.where(F.col("updated_at") >= F.to_timestamp(F.lit(MID)))
    _merge(spark, pieces, raw, early, players)
    split = as_bag(_merge(spark, pieces, raw, late, players).collect())
    assert split == once

    rebuilt = Workspace(spark, f"{scratch.root}/full-{new_run_id()}")
    full = player_week_from(rebuilt, stats.weekly_stats(raw), players)
    assert as_bag(full.select(*_merge(spark, whole, raw, after, players).columns).collect()) == once


def test_conflicting_corrections_of_a_seasons_only_row_leave_the_season_empty(spark, scratch):
    folder = data_dir("sf0.001")
    players = ingest_players(spark, folder, scratch)
    raw = feed(spark, folder, "player_stat_feed")
    known = stats.weekly_stats(raw).join(players.where("name IS NOT NULL"), ["player_id", "season"], "left_semi")
    key = known.orderBy("season", "player_id", "week").first()
    line = raw.where(
        (F.col("player_id") == key["player_id"]) & (F.col("season") == key["season"]) & (F.col("week") == key["week"])
    ).limit(1).withColumn("updated_at", F.to_timestamp(F.lit("2021-01-01 00:00:00"))).checkpoint()
    late = line.withColumn("updated_at", F.to_timestamp(F.lit("2022-06-01 00:00:00")))
    conflict = late.unionByName(late.withColumn("passing_yards", F.coalesce("passing_yards", F.lit(0)) + 1))
    store = Workspace(spark, f"{scratch.root}/store-{new_run_id()}")
    assert player_week_from(store, stats.weekly_stats(line), players).count() == 1
    assert _merge(spark, store, line.unionByName(conflict), conflict, players).count() == 0


def test_a_restarted_merge_resumes_its_committed_run(spark, scratch):
    ws = Workspace(spark, f"{scratch.root}/resume", new_run_id())
    first = as_bag(upsert_player_week(spark, data_dir("sf0.001"), ws).collect())
    again = Workspace(spark, ws.root, ws.run_id)
    assert as_bag(upsert_player_week(spark, data_dir("sf0.001"), again).collect()) == first
    assert Workspace(spark, f"{ws.root}/stores/{ws.run_id}").read_current("player_week").count() == sum(first.values())
