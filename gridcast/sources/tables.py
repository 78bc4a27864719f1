"""Job tables in the cluster's shared folder.

Every job writes its tables below the folder named by ``spark.checkpoint.dir``
(or a root the caller passes).  A table is a directory of runs::

    <root>/<table>/run=<run id>/season=<season>/part-*.parquet
    <root>/<table>.commits/run=<run id>/part-*.parquet

A run never touches another run's files, so reruns, retries and concurrent
jobs are safe.  A run counts only once it has committed a record of the
seasons it covers: one row, with the table's schema.  Readers either take one
run (a job's own output) or the current table: the latest run of every
season, where a rerun for some seasons replaces only those seasons, and a
season that a run found empty is empty.  A job restarted under the same run
id skips the tables it committed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "run string, every_season boolean, seasons array<string>, table_schema string"

# Passed as ``covers`` by a run that rebuilds a table from the whole feed.
EVERY_SEASON = "every season"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across drivers."""
    now = time.time_ns()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}-" + uuid.uuid4().hex[:10]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing file or folder (no job is run)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


class Workspace:
    """The tables one run of a job writes, under ``root`` (default: the shared folder)."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/gridcast").rstrip("/")
        self.run_id = run_id or new_run_id()

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def run_path(self, table: str) -> str:
        return f"{self.root}/{table}/run={self.run_id}"

    def _commit_path(self, table: str) -> str:
        return f"{commits_path(self.table_path(table))}/run={self.run_id}"

    def is_complete(self, table: str) -> bool:
        """True when this run already wrote and committed ``table``."""
        return path_exists(self.spark, f"{self._commit_path(table)}/_SUCCESS")

    def write(
        self,
        df: DataFrame,
        table: str,
        partition_by: tuple[str, ...] = (),
        covers: Iterable[int | None] | str | None = None,
    ) -> DataFrame:
        """Write ``df`` as this run's version of ``table`` and return it read back.

        Reading the written files back cuts the lineage: later steps and
        retries start from stored data instead of recomputing the plan.
        If this run already completed the table (a restart), nothing is
        written.  An unfinished attempt of this same run is replaced.

        ``covers`` names the seasons the run replaces in the current table,
        also those for which ``df`` has no rows: a list, or ``EVERY_SEASON``.
        By default a table partitioned by season covers the seasons it has
        rows for, and any other table is replaced whole.
        """
        if self.is_complete(table):
            return self.read_run(table, df.schema)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.run_path(table))
        written = self.read_run(table, df.schema)
        every = covers == EVERY_SEASON or (covers is None and "season" not in partition_by)
        if every:
            seasons = []
        elif covers is None:
            seasons = [row[0] for row in written.select(F.col("season").cast("string")).distinct().collect()]
        else:
            seasons = [None if s is None else str(s) for s in covers]
        commit = self.spark.createDataFrame([(self.run_id, every, seasons, df.schema.json())], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("overwrite").parquet(self._commit_path(table))
        return written

    def read_run(self, table: str, schema: StructType | None = None) -> DataFrame:
        """This run's version of ``table``, with the columns in their written order and types."""
        reader = self.spark.read
        if schema is None:
            return reader.parquet(self.run_path(table))
        return reader.schema(schema).parquet(self.run_path(table)).select(*[F.col(f.name) for f in schema.fields])

    def read_current(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The current ``table``: for every season, the rows of the latest run that covers it."""
        return read_current(self.spark, self.table_path(table), schema)


def commits_path(table_path: str) -> str:
    """The folder of a table's commit records."""
    return f"{table_path}.commits"


def current_runs(commits: Sequence[tuple[str, bool, Sequence[str | None]]]) -> tuple[str | None, dict[str | None, str]]:
    """The latest run that covers every season, and the later run of each season replaced since.

    ``commits`` holds (run id, covers every season, covered seasons); run ids
    order the runs and never repeat.
    """
    base: str | None = None
    replaced: dict[str | None, str] = {}
    for run, every, seasons in sorted(commits, key=lambda c: c[0]):
        if every:
            base, replaced = run, {}
        else:
            replaced |= {season: run for season in seasons}
    return base, replaced


def read_current(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """Latest committed run per season of a run table (see module docstring).

    Only the commit records (one row per run) are read to choose the runs.
    The scan then lists the folders of the chosen runs alone, and the seasons
    taken from each are literal partition filters.
    """
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(commits_path(table_path)).collect()
    base, replaced = current_runs([(c["run"], c["every_season"], c["seasons"]) for c in commits])
    newest = max(commits, key=lambda c: c["run"])
    stored = StructType.fromJson(json.loads(newest["table_schema"]))
    seasons_of: dict[str, list[str | None]] = {}
    for season, run in replaced.items():
        seasons_of.setdefault(run, []).append(season)
    runs = sorted({*seasons_of, *([base] if base else [])})
    if not runs:
        return spark.createDataFrame([], schema or stored)
    rows = (
        spark.read.schema(StructType(list(stored.fields)).add("run", "string"))
        .option("basePath", table_path)
        .parquet(*[f"{table_path}/run={run}" for run in runs])
    )

    def in_seasons(seasons: Iterable[str | None]) -> Column:
        kind = stored["season"].dataType
        found = F.col("season").isin([F.lit(s).cast(kind) for s in seasons if s is not None])
        found = F.coalesce(found, F.lit(False))
        return found | F.col("season").isNull() if None in seasons else found

    picks = [(F.col("run") == run) & in_seasons(seasons) for run, seasons in sorted(seasons_of.items())]
    if base:
        kept = F.col("run") == base
        picks.append(kept & ~in_seasons(list(replaced)) if replaced else kept)
    current = rows.where(reduce(lambda a, b: a | b, picks))
    return current.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in (schema or stored).fields])
