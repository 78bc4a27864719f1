"""The corpus pipeline and its stages on documents with odd ids and columns."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import stages
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, n_chars long, corpus_row_key long"


def documents(spark, rows):
    """Numbered documents of one source from pairs of id and text."""
    return spark.createDataFrame([(i, t, "a", len(t), n) for n, (i, t) in enumerate(rows)], SCHEMA)


def test_mix_takes_every_row_by_itself(spark):
    rows = [(None, "no id"), (None, "none either"), *[(7, f"seven {n}") for n in range(20)], (8, "eight")]
    mixed = stages.mix(spark, documents(spark, rows), "")
    assert stages.ROW not in mixed.columns
    # One source gives all its words once.
    assert Counter((r["doc_id"], r["text"]) for r in mixed.collect()) == Counter(rows)


def test_exact_copies_go_row_by_row(spark):
    rows = [(5, "same"), (5, "same"), (None, "same"), (None, "no id"), (None, "no  id"), (3, "twin"), (9, "twin"), (9, "only here")]
    left = stages.drop_exact_copies(spark, documents(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"].split()[0]) for r in left) == Counter([(5, "same"), (None, "no"), (3, "twin"), (9, "only")])


def test_near_copies_go_row_by_row(spark):
    text = lambda name, last: " ".join([*(f"{name}{n}" for n in range(60)), last])
    rows = [(9, text("a", "x")), (9, text("b", "x")), (4, text("a", "y")), (None, text("c", "x")), (None, text("c", "y")), (2, text("d", "x")), (2, text("d", "y"))]
    left = stages.drop_near_copies(spark, documents(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"][0]) for r in left) == Counter([(9, "b"), (4, "a"), (None, "c"), (2, "d")])


def test_packing_keeps_large_ids_beside_null(spark):
    rows = [(None, "no id"), ((1 << 60) + 1, "large"), (7, "seven"), (7, "seven")]
    pieces = stages.pack(spark, documents(spark, rows).drop(stages.ROW), "").collect()
    assert Counter(p["doc_id"] for p in pieces) == Counter(i for i, _ in rows)


def test_whole_pipeline_with_other_columns(spark, tmp_path):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").drop("n_chars")
    extra = {c: F.lit(7) for c in ("size", "taken", "row_key", "first_words", "document", "score", "keys", "id")}
    docs.withColumns(extra).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{source}/labels.parquet", f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    plain = corpus_pipeline.run(spark, source).collect()
    assert len(plain) > 50 and Counter((p["doc_id"], p["start"], p["ids_crc32"]) for p in pieces) == Counter((p["doc_id"], p["start"], p["ids_crc32"]) for p in plain)
