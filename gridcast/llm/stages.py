"""Stages of the corpus pipeline: each takes the documents that its predecessor kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import exact_dedup, mixing, packing, quality, shingle_join
from gridcast.llm.jobs import KEEP_SCORE, quality_model
from gridcast.llm.storage import stored, table
from gridcast.llm.tokens import default_tokenizer

# The first stage numbers the rows, and the numbers are written with them: ids may repeat or be NULL.
ROW = "corpus_row_key"


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows of ``dropped``, whose keys are written first: a short list then needs no shuffle of the texts."""
    return docs.join(stored(dropped.select(ROW), "dropped_documents"), ROW, "left_anti").select(docs.columns)


def by_id() -> Column:
    """A key for each row that sorts by id, NULL last, and tells rows with equal ids apart."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts, learned from the folder's ``labels``, each with a row key."""
    model = quality_model(docs, table(spark, folder, "labels"))
    return quality.accepted(docs, model, KEEP_SCORE).withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without exact copies: of equal texts the smallest id stays."""
    found = exact_dedup.mark_copies(docs.select(by_id().alias("by_id"), "text"), id_col="by_id")
    return without(docs, found.where("NOT kept").select(f"doc_id.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: five-word shingles, a similarity of 0.8 or more, the smallest id."""
    groups = shingle_join.link_documents(docs, width=5, percent=80, id_col=ROW)
    linked = stored(groups.where("component_id <> doc_id").select("component_id", F.col("doc_id").alias(ROW)), "linked_documents")
    members = linked.union(linked.select("component_id", "component_id").distinct())
    named = stored(members.join(docs.select(ROW, by_id().alias("by_id")), ROW), "linked_ids")
    first = named.groupBy("component_id").agg(F.min("by_id").alias("first")).select(f"first.{ROW}")
    return without(docs, named.join(first, ROW, "left_anti"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them.

    A document taken several times has as many rows.  The one document of a
    source in which its last pass ends adds a row with the words still taken.
    Documents without words do not enter the mix.
    """
    taken = mixing.mix_sources(docs, row_col=ROW).where("taken > 0").select(ROW, "size", "taken")
    whole = F.floor(F.col("taken") / F.col("size"))
    words = F.col("taken") - whole * F.col("size")
    copies = F.concat(
        F.array_repeat(F.lit(0).cast("long"), whole.cast("int")), F.when(words > 0, F.array(words)).otherwise(F.array().cast("array<bigint>"))
    )
    # Kept in one column, the documents' own columns clash with none of these.
    documents = docs.select(F.col(ROW), F.struct(*docs.columns).alias("document"))
    rows = documents.join(taken, ROW).withColumn("first_words", F.explode(copies))
    whole_text = F.col("document.text")
    spaced = F.trim(F.regexp_replace(whole_text, exact_dedup.WHITE_SPACE, " "))
    part = F.call_function("substring_index", spaced, F.lit(" "), F.col("first_words").cast("int"))
    is_whole = F.col("first_words") == 0
    changed = {"text": F.when(is_whole, whole_text).otherwise(part), "n_chars": F.when(is_whole, F.col("document")["n_chars"]).otherwise(F.length(part).cast("long"))}
    return rows.select([changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns if c != ROW])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens that hold the sources in the proportions of the mix."""
    return packing.pack(docs, default_tokenizer())
