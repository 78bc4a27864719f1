"""A bounded, evenly spread sample of labelled documents as short vectors, for fitting small models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_vectors(
    docs: DataFrame, labels: DataFrame, per_label: int, vectors: Callable[[list[str | None]], np.ndarray], seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """The ``vectors`` (half precision) and labels of up to ``per_label`` documents of each label.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``; rows
    without a label are left out.  Which documents are taken depends on a
    hash of the id alone, so reruns fit the same model.  Ids are chosen first
    and broadcast, at most ``per_label`` for each label, so no text is
    shuffled.  The driver gets one short vector for each of them.
    """
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id"))
    chosen = labels.select("doc_id", "label").where("label IS NOT NULL").withColumn("place", place).where(F.col("place") <= per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("label").cast("string"))), "doc_id")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = vectors(batch["text"].tolist()).astype(np.float16)
            yield pd.DataFrame({"label": batch["label"], "doc_id": batch["doc_id"], "vector": [r.tobytes() for r in rows]})

    rows = texts.mapInPandas(
        read, "label string, doc_id long, vector binary"
    ).toPandas().sort_values(["label", "doc_id"], kind="stable")
    if rows.empty:
        return np.zeros((0, 0), dtype=np.float16), np.array([], dtype=object)
    return np.stack([np.frombuffer(v, dtype=np.float16) for v in rows["vector"]]), rows["label"].to_numpy(dtype=object)
