"""Hard negatives: for an anchor and each of its positives, the most similar vectors of other labels within limits.

Inner products are searched with sorted coordinate lists.  Vectors of similar
length share a bucket, which keeps its directions sorted along every
coordinate.  A score that must be reached bounds the angle between an anchor
and a vector of the bucket, and so the vector's value on every coordinate.
The ranges on the anchor's largest coordinates are intersected, and only what
is left is scored.  The score to reach rises as better vectors are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored

BUCKET_ROWS = 1024
# Blocks are searched by one task each: enough of them to use a cluster, of a size that fits in a task.
LEAST_BLOCKS = 64
MOST_BLOCK_ROWS = 1 << 17
# Coordinates whose ranges are intersected.
FOCUS = 3
ROUNDING = 1e-9

FOUND = "anchor long, anchor_id long, positive_id long, positive_score double, place int, id long, score double"


class Bucket:
    """Vectors of similar length, with a sorted list of their directions along each coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, rows: np.ndarray):
        self.rows, self.vectors, self.longest = rows, vectors[rows], lengths[rows].max()
        self.units = self.vectors / np.maximum(lengths[rows], np.finfo(float).tiny)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0).T.copy()

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Places that hold every vector whose inner product with ``query`` is at least ``least``."""
        if least <= 0:
            return slice(None)
        reach = length * self.longest
        if reach * (1 + ROUNDING) < least:
            return np.zeros(0, dtype=np.int64)
        angle = math.acos(min(1.0, least / reach))
        unit = query / length
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(own + angle, math.pi)) - ROUNDING
        high = np.cos(np.maximum(own - angle, 0)) + ROUNDING
        ends = [np.searchsorted(self.sorted[f], (a, b)) for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda k: ends[k][1] - ends[k][0])
        found = self.order[ends[first][0] : ends[first][1], focus[first]]
        for k, f in enumerate(focus):
            if k != first:
                values = self.units[found, f]
                found = found[(values >= low[k]) & (values <= high[k])]
        return found


class Block:
    """One block of vectors in buckets, longest first."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.numbers, self.labels = ids, numbers, labels
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.buckets = [Bucket(vectors, lengths, order[at : at + BUCKET_ROWS]) for at in range(0, len(order), BUCKET_ROWS)]

    def best(
        self, query: np.ndarray, number: int, label: int, same: bool, limits: list[tuple[float, float]], count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``limits``, the ``count`` best scores within them and their rows; ties by id.

        Only rows whose label equals ``label`` count, or only others; never the row ``number``.
        """
        length = float(np.linalg.norm(query))
        best = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in limits]
        least = [low for low, _ in limits]
        for bucket in self.buckets:
            places = bucket.candidates(query, length, min(least, default=math.inf))
            rows = bucket.rows[places]
            scores = bucket.vectors[places] @ query
            usable = ((self.labels[rows] == label) == same) & (self.numbers[rows] != number)
            for k, (_, high) in enumerate(limits):
                new = usable & (scores >= least[k]) & (scores <= high)
                if not new.any():
                    continue
                values, found = np.concatenate([best[k][0], scores[new]]), np.concatenate([best[k][1], rows[new]])
                top = np.lexsort((self.ids[found], -values))[:count]
                best[k] = values[top], found[top]
                if len(top) == count:
                    least[k] = max(least[k], values[top[-1]])
        return best


def _columns(part: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [part.column(name).to_numpy(zero_copy_only=False) for name in names]


def _vectors(part: pa.RecordBatch) -> np.ndarray:
    return part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, same: bool, count: int, limits: tuple[int, int] | None) -> DataFrame:
    """The best ``count`` rows for every anchor and each of its ``positives``, over all ``rows``.

    Every block of rows meets every anchor: a task holds one block, and the anchors pass by it.
    """

    def scores_within(score: float) -> tuple[float, float]:
        if limits is None:
            return -math.inf, math.inf
        return (limits[0] * score / 100, limits[1] * score / 100) if score >= 0 else (math.inf, -math.inf)

    def answers(block: Block, part: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for number, name, label, query, positives in zip(*_columns(part, "number", "id", "label"), _vectors(part), part.column("positives").to_pylist()):
            found = block.best(query, number, label, same, [scores_within(p["score"]) for p in positives], count)
            for place, (positive, (scores, places)) in enumerate(zip(positives, found)):
                out += [(number, name, positive["id"], positive["score"], place, i, s) for i, s in zip(block.ids[places].tolist(), scores.tolist())]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int64(), pa.float64()]
        columns = list(zip(*out)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in FOUND.split(", ")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack(_columns(batch, "size", "block", "asks"), axis=1).astype(np.int64)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for a, b in zip(starts, starts[1:]):
                part = batch.slice(a, b - a)
                if key != tuple(keys[a, :2]):
                    key, parts, block = tuple(keys[a, :2]), [], None
                if not keys[a, 2]:
                    parts.append((*_columns(part, "id", "number", "label"), _vectors(part)))
                elif parts:
                    block = block or Block(*(np.concatenate(c) for c in zip(*parts)))
                    yield answers(block, part)

    none = F.lit(None).cast("array<struct<id: bigint, score: double>>")
    held = rows.select("size", F.pmod(F.xxhash64("number"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "number", "id", "label", "vector", none.alias("positives"))
    asked = anchors.select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(1).alias("asks"), "number", "id", "label", "vector", "positives")
    spread = held.union(asked).repartition("size", "block").sortWithinPartitions("size", "block", "asks")
    found = spread.mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows for which ``anchor`` holds are compared with all rows.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    inner products, ties by id.  Its negatives for each of them are the
    ``negatives`` best rows of other labels that score from ``low`` to
    ``high`` hundredths of the positive's score, ties by id; a positive with a
    score below 0 has none.  Scores are doubles, so those of whole-number
    vectors are exact up to 2**53.

    Rows whose label or vector is NULL, or whose vector is empty or has a NULL
    or non-finite component, take no part.  Vectors of different sizes are
    not compared.  Rows that repeat an id are rows of their own.  An anchor
    without positives or negatives has no row.  Other columns are ignored.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    rows = stored(
        vectors.select(
            F.monotonically_increasing_id().alias("number"),
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("long").alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(anchor, F.lit(False)).alias("anchor"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", usable))
        .withColumn("size", F.size("vector").cast("long")),
        "labelled_vectors",
    )
    n = rows.count()
    blocks = max(1, -(-n // min(max(n // LEAST_BLOCKS, BUCKET_ROWS), MOST_BLOCK_ROWS)))
    anchors = rows.where("anchor")
    all_scores = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0.0).alias("score")))
    near = _search(rows, anchors.withColumn("positives", all_scores), blocks, True, positives, None)
    chosen = near.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives")).withColumnRenamed("anchor", "of")
    asked = stored(anchors.join(chosen, F.col("number") == F.col("of")).drop("of"), "anchors_with_positives")
    return _search(rows, asked, blocks, False, negatives, (low, high)).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
