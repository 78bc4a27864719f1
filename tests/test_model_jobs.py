"""Properties of the boosted-tree jobs on the small tables (their values are learned, not fixed)."""

import pytest
from gridcast.plans import  ingest
from gridcast.sources.tables import Workspace, new_run_id
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def shared(spark):
    from gridcast.sources.tables import shared_dir

    return f"{shared_dir(spark)}/model-tests-{new_run_id()}"


def _ws(spark, root):
    return Workspace(spark, root)


def test_a_restarted_run_skips_completed_tables(spark, shared):
    folder = data_dir("sf0.001")
    ws = Workspace(spark, f"{shared}/restart", new_run_id())
    first = sorted(ingest.normalize_player_week(spark, folder, ws).collect())
    assert ws.is_complete("player_week") and ws.is_complete("players") and ws.is_complete("weekly_stats")
    again = Workspace(spark, ws.root, ws.run_id)
    assert sorted(ingest.normalize_player_week(spark, folder, again).collect()) == first
