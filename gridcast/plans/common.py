"""Shared plumbing of the jobs: the workspace of a feed folder and the feed readers."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.feeds import read_feed
from gridcast.sources.tables import Workspace, shared_dir

FITS_AT_ONCE = 3


def workspace_for(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> Workspace:
    """The caller's workspace, or a fresh run under ``<shared dir>/gridcast/<feed folder tag>``.

    Tables of different feed folders never mix: the tag holds the folder's
    name and a hash of its full path.
    """
    if workspace is not None:
        return workspace
    clean = feed_dir.rstrip("/")
    tag = f"{os.path.basename(clean) or 'feeds'}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"
    return Workspace(spark, f"{shared_dir(spark)}/gridcast/{tag}")


def feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return read_feed(spark, feed_dir, name)


def side_by_side(spark: SparkSession, job: Callable[..., tuple], items: Iterable[tuple]) -> list[tuple]:
    """``job(*item)`` for every item, in order, ``FITS_AT_ONCE`` at a time.

    A fit is a chain of short Spark jobs, which leave most of a cluster idle.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(lambda run: run(), [inherit(partial(job, *item)) for item in items], chunksize=1)
