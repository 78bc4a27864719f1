"""The training-data operators applied to whole tables: each job takes a session and a folder.

A folder holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as
Parquet datasets named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import conversations, exact_dedup, hard_negatives, language, mixing, packing, quality, repeated_passages, secrets, shingle_join, token_store, vector_dedup, web_archive
from gridcast.llm.storage import new_folder, table
from gridcast.llm.tokens import default_tokenizer

# Documents that score less are of low quality.
KEEP_SCORE = 0.3


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies of documents: which one stays and how many share each text."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.span_text(by_pattern), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"),
        count("entropy").alias("n_entropy"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from each document, with sources weighing 1, 2, 3 in turn."""
    return mixing.mix_sources(table(spark, folder, "documents"), weights=(1, 2, 3), max_repeats=3)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to a content-addressed web archive and read back from it."""
    archive = new_folder(spark, "web_archive")
    web_archive.write_archive(table(spark, folder, "pages"), archive)
    return web_archive.read_index(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as directly addressable codes and read back."""
    path = new_folder(spark, "token_store")
    token_store.write_tokens(table(spark, folder, "documents"), path, default_tokenizer())
    return token_store.read_documents(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, sources in their natural proportions."""
    return packing.pack(table(spark, folder, "documents"), default_tokenizer())


def _fold(folds: int):
    """The fold of a document: a hash of its id, so that it stays the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    training = docs.where(_fold(4) != 2).select("doc_id", "text", F.col("lang").alias("label"))
    found = language.identify(docs, language.fit_languages(training))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out of training."""
    docs = table(spark, folder, "documents")
    found = quality.score(docs, quality_model(docs, table(spark, folder, "labels")))
    return found.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.SubwordModel | None:
    """A quality model fitted to the labels outside the held-out fold."""
    training = labels.where((_fold(5) != 0) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(docs, training)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return vector_dedup.link_vectors(table(spark, folder, "embeddings"), min_cosine=0.9)


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, Jaccard similarity 0.9."""
    return shingle_join.link_documents(table(spark, folder, "documents"), width=3, percent=90)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns``, its cheapest repair, and a digest of the repaired text."""
    repaired = conversations.repair(turns)
    digests = conversations.text_digests(repaired.turns).withColumnRenamed("conv_id", "of")
    return repaired.report.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *repaired.report.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )


def contrastive_negatives(vectors: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five closest positives of every hundredth vector; scores are whole numbers."""
    found = hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte passages that an earlier one has."""
    return repeated_passages.remove_repeats(table(spark, folder, "documents"), length=50).drop("kept")
