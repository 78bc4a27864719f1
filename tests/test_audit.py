import pytest

from gridcast.errors import ContractError
from gridcast.operators import contracts
from gridcast.plans import audit

CONTRACT = [("player_id", "string"), ("season", "bigint"), ("games", "bigint"), ("points", "double")]
KEY = ["player_id", "season"]


def table(spark, rows, schema="player_id string, season bigint, games double, points double, extra string"):
    return spark.createDataFrame([(*r, "x") for r in rows], schema)


def test_every_breach_is_counted(spark):
    players = table(spark, [("a", 2024, 1.0, 1.0), ("b", 2024, 1.0, 1.0)])
    rows = [("a", 2024, 3.0, 5.0), ("a", 2024, 3.0, None), ("A", 2024, None, 1.0), ("b", 2023, 1.0, None), (None, 2024, 1.0, 1.0), ("b", 2024, 2.0, 2.0)]
    report = audit.audit_tables({"broken": (table(spark, rows), CONTRACT, KEY), "players": (players, CONTRACT, KEY)}, players)
    assert [tuple(r) for r in report.orderBy("table_name").collect()] == [("broken", 6, 1, 2, 2, 3, False), ("players", 2, 0, 0, 0, 0, True)]
    with pytest.raises(ContractError, match="broken has 1 repeated keys and 2 missing"):
        audit.require_passed(report)
    assert audit.require_passed(report.where("passed")).count() == 1


def test_an_empty_table_passes(spark):
    empty = table(spark, [])
    assert tuple(audit.audit_tables({"none": (empty, CONTRACT, KEY)}, empty).first()) == ("none", 0, 0, 0, 0, 0, True)


def test_missing_columns_and_lossy_values_fail_by_name(spark):
    with pytest.raises(ContractError, match=r"\['games', 'points'\]"):
        contracts.lossless(table(spark, []).drop("points", "games"), CONTRACT, "t")
    with pytest.raises(Exception, match="t.games does not fit bigint: 1.5"):
        contracts.lossless(table(spark, [("a", 1, 1.5, 1.0)]), CONTRACT, "t").collect()
