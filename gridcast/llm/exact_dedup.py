"""Exact copies of documents, found by a distributed sort of their contents.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spread: int = 64) -> DataFrame:
    """One row per row of ``docs``: which document of equal text stays, and how many share the text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.

    The sort key is the text's first characters and a hash of all of it, so
    the sampled splitters that deal rows to tasks stay short however long the
    texts are; within a task the external sort places equal texts side by
    side and neighbours are compared in full, which gives each run of equal
    texts its smallest id and its size.  A text copied millions of times would
    still fill one task, so its rows are dealt into ``spread`` runs by id.
    Each run is then one short row, and SHA-256 only joins the runs of a text.

    A NULL text counts as empty.  Rows that repeat both id and text count in
    ``group_size``, and only one of them is kept.  A NULL id sorts after all
    others.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ").alias("body"),
    ).select(
        "doc_id",
        "body",
        F.substring("body", 1, 32).alias("head"),
        F.xxhash64("body").alias("tie"),
        F.pmod(F.xxhash64("doc_id"), F.lit(spread)).alias("run"),
    )
    same_run = Window.partitionBy("head", "tie", "run", "body")
    by_id = same_run.orderBy(F.col("doc_id").asc_nulls_last())
    neighbours = (
        rows.repartitionByRange("head", "tie", "run")
        .select(
            "doc_id",
            "run",
            F.sha2("body", 256).alias("text_sha256"),
            F.row_number().over(by_id).alias("place"),
            F.lead("run").over(by_id).isNull().alias("last"),
            F.first("doc_id").over(by_id).alias("first_id"),
        )
        .checkpoint()
    )
    runs = neighbours.where("last").select("text_sha256", "run", "first_id", F.col("place").alias("n"))
    same_text = Window.partitionBy("text_sha256")
    groups = runs.select(
        "text_sha256",
        "run",
        F.min("first_id").over(same_text).alias("keep_id"),
        F.sum("n").over(same_text).alias("group_size"),
    )
    return neighbours.drop("first_id").join(groups, ["text_sha256", "run"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )
