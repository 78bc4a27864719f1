"""Mixture-controlled packing of documents into training sequences.

Sources are queues of documents served by deficit round-robin: on each turn a
source earns its part of one sequence and sends the whole tokens it has
earned; what is left over is carried to its next turn, into the next
sequence, and from one span of sequences to the next.  So every full sequence
holds the sources in their target proportions.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.tokens import encoder

END_OF_TEXT = 1
SPAN_TOKENS = 1 << 20
# A rare source waits for its next turn rather than send a shorter piece of a longer document.
PIECE_TOKENS = 16

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


def pack_span(queues: dict, earned: dict, credits: dict, window: int, piece_tokens: int = PIECE_TOKENS) -> Iterator[tuple]:
    """Serve ``queues`` (source: deque of (document, tokens)) until all are empty.

    On each turn a source earns ``earned`` tokens on top of its ``credits``.
    Yields ``(source, document, start, length, sequence, offset)``.  Every
    sequence but the last holds ``window`` tokens.
    """
    credits = dict(credits)
    starts = dict.fromkeys(queues, 0)
    active = deque(queues)
    sequence = offset = 0
    while active:
        source = active.popleft()
        queue = queues[source]
        alone = not active
        credits[source] += earned[source]
        while queue:
            document, tokens = queue[0]
            left = tokens - starts[source]
            if not alone and credits[source] < min(left, piece_tokens):
                break
            send = left if alone else min(left, int(credits[source]))
            credits[source] -= send
            while send:
                length = min(send, window - offset)
                yield source, document, starts[source], length, sequence, offset
                starts[source] += length
                send -= length
                offset += length
                if offset == window:
                    sequence, offset = sequence + 1, 0
            if starts[source] == tokens:
                queue.popleft()
                starts[source] = 0
        if queue:
            active.append(source)


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = 2048,
    span_tokens: int = SPAN_TOKENS,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence; one row per piece.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, source``.  A document is the ids of its whole text and the id 1;
    a NULL or empty text is that id alone.  Sequences hold ``window`` tokens;
    only the last of each span of about ``span_tokens`` may hold fewer and is
    padded.

    The documents of a source form one line of tokens.  Every line is cut
    into as many equal parts as there are spans, through documents where
    need be, so every span gets exactly its part of every source; the
    fraction of a token that a cut leaves over is the source's first credit.
    A span is packed by one task.  Rows that repeat an id are packed
    separately; a NULL source is a source.
    """
    end = END_OF_TEXT.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        part_id = TaskContext.get().partitionId()
        sent: dict = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(words.encode(text.as_py()) + end, dtype="<u4") for text in part.column(2)]
                before = []
                for source, own in zip(part.column(1).to_pylist(), ids):
                    before.append(sent.get(source, 0))
                    sent[source] = before[-1] + len(own)
                packed = [i.astype("<u2").tobytes() if i.max() < 1 << 16 else i.tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array([part_id] * len(ids), pa.int32()),
                        pa.array(before, pa.int64()),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array(packed, pa.binary()),
                    ],
                    names=["doc_id", "source", "part", "before", "n_tokens", "ids"],
                )

    encoded = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text")).mapInArrow(
            encode, "doc_id long, source string, part int, before long, n_tokens long, ids binary"
        ),
        "packing_tokens",
    )
    # The parts of a line stand in the order of a hash, so that neighbouring input files do not meet.
    line = Window.partitionBy("of_source")
    earlier = line.orderBy(F.xxhash64("of_part", F.lit(seed)), "of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        encoded.groupBy(F.col("source").alias("of_source"), F.col("part").alias("of_part"))
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("*", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"), F.sum("tokens").over(line).alias("line")),
        "packing_parts",
    )
    total = parts.agg(F.sum("tokens")).first()[0] or 1
    spans = -(-total // span_tokens)

    # Span k of a line starts at the token floor(k * line / spans); decimals hold the products.
    wide = lambda c: c.cast("decimal(19,0)")
    many = F.lit(spans).cast("decimal(12,0)")
    whole = lambda a, b: F.floor(F.call_function("div", a, b)).cast("long")
    span_of = lambda token: whole(wide(token + 1) * many - 1, wide(F.col("line")))
    span_start = lambda span: whole(span.cast("decimal(12,0)") * wide(F.col("line")), many)
    first = F.col("part_start") + F.col("before")
    placed = (
        encoded.join(parts, encoded["source"].eqNullSafe(parts["of_source"]) & (encoded["part"] == parts["of_part"]))
        .withColumn("first", first)
        .withColumn("span", F.explode(F.sequence(span_of(F.col("first")), span_of(F.col("first") + F.col("n_tokens") - 1))))
        .withColumn("cut", F.greatest(span_start(F.col("span")) - F.col("first"), F.lit(0)))
        .withColumn("size", F.least(span_start(F.col("span") + 1) - F.col("first"), F.col("n_tokens")) - F.col("cut"))
        .withColumn("width", F.when(F.octet_length("ids") == 2 * F.col("n_tokens"), 2).otherwise(4))
        # pandas turns whole numbers beside NULL into fractions, which do not hold large ids: NULL is a column of its own.
        .select(
            "span",
            "line",
            "first",
            "source",
            F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
            F.col("doc_id").isNull().alias("unnamed"),
            "n_tokens",
            "cut",
            "size",
            "width",
            F.substring("ids", (F.col("cut") * F.col("width") + 1).cast("int"), (F.col("size") * F.col("width")).cast("int")).alias("ids"),
        )
    )

    def pack_one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["first"], kind="stable")
        names = [None if pd.isna(s) else s for s in rows["source"]]
        data, widths = rows["ids"].tolist(), rows["width"].tolist()
        queues: dict = {}
        held: dict = {}
        for row, (source, size) in enumerate(zip(names, rows["size"].tolist())):
            queues.setdefault(source, deque()).append((row, size))
            held[source] = held.get(source, 0) + size
        queues = {s: queues[s] for s in sorted(queues, key=lambda s: (s is None, s or ""))}
        everything = sum(held.values())
        earned = {s: n * window / everything for s, n in held.items()}
        credits = {s: int(key[0]) * n % spans / spans for s, n in zip(names, rows["line"].tolist())}
        pieces = list(pack_span(queues, earned, credits, window))
        crcs, last = [], {}
        for source, row, start, length, _, _ in pieces:
            known, ids = last.get(source, (None, None))
            if known != row:
                ids = memoryview(np.frombuffer(data[row], dtype=f"<u{widths[row]}").astype("<u4").tobytes())
                last[source] = (row, ids)
            crcs.append(crc32(ids[4 * start : 4 * (start + length)]))
        _, row, start, length, sequence, offset = (np.array(c, dtype=object if i == 0 else np.int64) for i, c in enumerate(zip(*pieces)))
        return pd.DataFrame(
            {
                "doc_id": pd.arrays.IntegerArray(rows["doc_id"].to_numpy()[row], rows["unnamed"].to_numpy()[row]),
                "start": rows["cut"].to_numpy()[row] + start,
                "length": length,
                "ids_crc32": crcs,
                "doc_tokens": rows["n_tokens"].to_numpy()[row],
                "sequence_id": (int(key[0]) << 32) + sequence,
                "offset": offset,
                "source": np.array(names, dtype=object)[row],
            }
        )

    return placed.groupBy("span").applyInPandas(pack_one, PIECES)
