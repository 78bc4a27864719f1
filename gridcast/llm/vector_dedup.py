"""Near-duplicate vectors by cosine: random-hyperplane hashing, exact verification, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.blocks import compare_within
from gridcast.llm.components import connected_components, local_roots
from gridcast.llm.storage import stored

# Vectors that a bucket should hold on average.
BUCKET = 256


def hash_plan(n: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Signs per code and number of tables for ``n`` vectors.

    Codes are just long enough for buckets of ``BUCKET`` vectors; there are
    enough tables for two vectors at ``min_cosine`` to share a code in one of
    them with probability ``recall``.
    """
    bits = max(1, min(60, math.ceil(math.log2(max(n, 1) / BUCKET))) if n > BUCKET else 1)
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def _usable(vectors: pd.Series) -> Iterator[np.ndarray | None]:
    """Each vector in double precision at unit length; None if it cannot be compared."""
    for vector in vectors:
        values = None if vector is None else np.asarray(vector, dtype=np.float64)
        scale = np.abs(values).max(initial=0.0) if values is not None else 0.0
        if values is None or not np.isfinite(values).all() or scale == 0:
            yield None
        else:
            values = values / scale + 0.0
            yield values / math.sqrt(values @ values)


def link_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.995, seed: int = 7, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when a table gives them the same code and their
    cosine in double precision is at least ``min_cosine``.  Equal vectors are
    compared once for all.  A vector that is NULL, zero, or holds a NULL or
    non-finite component links with nothing; neither do vectors of different
    lengths.  Rows that repeat an id count as separate vectors.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = list(_usable(batch["vector"]))
            yield pd.DataFrame({"id": batch["id"], "unit": [None if u is None else u.tobytes() for u in units]})

    units = stored(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        .mapInPandas(read, "id long, unit binary")
        .select(F.monotonically_increasing_id().alias("row"), "id", "unit", F.md5("unit").alias("content")),
        "unit_vectors",
    )
    classes = stored(units.where("unit IS NOT NULL").groupBy("content").agg(F.min("row").alias("first_row"), F.min("id").alias("low_id"), F.count(F.lit(1)).alias("copies")), "vector_classes")
    bits, tables = hash_plan(classes.count(), min_cosine, recall)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for unit in batch["unit"]:
                values = np.frombuffer(unit)
                if len(values) not in planes:
                    planes[len(values)] = np.random.default_rng([seed, len(values)]).standard_normal((tables * bits, len(values)))
                signs = (planes[len(values)] @ values > 0).reshape(tables, bits)
                codes.append((signs @ (1 << np.arange(bits, dtype=np.int64))).astype(np.int64))
            yield batch.assign(codes=codes)

    chosen = (
        units.join(classes, F.col("row") == F.col("first_row"))
        .select(F.col("row").alias("id"), "copies", "unit")
        .mapInPandas(encode, "id long, copies long, unit binary, codes array<long>")
    )
    coded = stored(chosen, "vector_codes")
    bucket = lambda frame: frame.select("*", F.posexplode("codes").alias("table", "code")).withColumn("bucket", F.xxhash64("table", "code", F.length("unit")))

    def compare(rows: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame | None:
        units = np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(len(rows), -1)
        near = units[left] @ units[right].T >= min_cosine
        if left is right:
            near = np.triu(near, 1)
        a, b = np.nonzero(near)
        if not len(a):
            return None
        a, b = left[a], right[b]
        codes, table = np.stack(rows["codes"].to_numpy()), int(rows["table"].iat[0])
        if table:  # pairs that an earlier table has found
            new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
            a, b = a[new], b[new]
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        used = np.flatnonzero(links)
        roots = local_roots(a, b, len(rows))
        return pd.DataFrame({"id": ids[used], "links": links[used].astype(np.int64), "root": ids[roots[used]]})

    found = stored(compare_within(bucket(coded), "bucket", compare, "id long, links long, root long"), "vector_links")
    labels = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = (
        classes.join(links.withColumnRenamed("id", "l"), F.col("first_row") == F.col("l"), "left")
        .join(labels, F.col("first_row") == F.col("node"), "left")
        .select("content", "low_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_row").alias("component"))
    )
    lowest = joined.groupBy("component").agg(F.min("low_id").alias("component_id"))
    known = joined.join(lowest, "component").select("content", "n_links", "component_id")
    return units.join(known, "content", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )
