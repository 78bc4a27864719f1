"""Token ids on disk as directly addressable codes.

An id is split into bytes, lowest first.  Level 0 holds the lowest byte of
every id and a bitmap that tells which ids go on; level 1 holds the next byte
of those, and so on.  A directory beside each bitmap counts the set bits
before every block of 512, so the place of an id's next byte is one lookup
and one short count, and any token is read without decoding its neighbours.

A store is a Parquet table with one row per segment: the documents in it,
their lengths, and the levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.tokens import encoder

BLOCK = 512
SEGMENT_TOKENS = 1 << 18
END_OF_TEXT = 1

SCHEMA = (
    "task int, segment int, first long, doc_ids array<long>, lengths array<long>, "
    "levels array<binary>, bitmaps array<binary>, directories array<binary>"
)


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """``ids`` (unsigned 32-bit) as byte levels, continuation bitmaps and rank directories."""
    levels, bitmaps, directories = [], [], []
    rest = ids.astype("<u4")
    while True:
        more = rest > 0xFF
        levels.append((rest & 0xFF).astype(np.uint8).tobytes())
        bitmaps.append(np.packbits(more, bitorder="little").tobytes())
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK)))]) if len(more) else np.zeros(1)
        directories.append(before.astype("<u4").tobytes())
        if not more.any():
            return levels, bitmaps, directories
        rest = rest[more] >> 8


def decode_levels(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype="<u4")
    for level, bitmap in zip(reversed(levels), reversed(bitmaps)):
        low = np.frombuffer(level, dtype=np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << 8
        ids = low
    return ids


def token_at(levels: list[bytes], bitmaps: list[bytes], directories: list[bytes], place: int) -> int:
    """The id at ``place`` of a segment, from one byte per level."""
    found = 0
    for depth, (level, bitmap, directory) in enumerate(zip(levels, bitmaps, directories)):
        found |= level[place] << 8 * depth
        if not bitmap[place >> 3] >> (place & 7) & 1:
            break
        block = place // BLOCK
        bits = int.from_bytes(bitmap[block * BLOCK // 8 : (place >> 3) + 1], "little") & ((1 << (place - block * BLOCK)) - 1)
        place = int.from_bytes(directory[4 * block : 4 * block + 4], "little") + bits.bit_count()
    return found


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids, in order of id, to the new store ``path``.

    Each document ends with the id 1; a NULL or empty text is that id alone.
    Documents are range-partitioned by id, and a task holds one segment at a
    time.  Rows that repeat an id are stored one after the other; a NULL id
    comes first.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = encoder(tokenizer), TaskContext.get().partitionId()
        end = END_OF_TEXT.to_bytes(4, "little")
        state = {"segment": 0, "first": 0}

        def segment(doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            levels, bitmaps, directories = encode_levels(ids)
            row = [task, state["segment"], state["first"], doc_ids, [len(p) // 4 for p in parts], levels, bitmaps, directories]
            state["segment"] += 1
            state["first"] += len(ids)
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, ARROW)], schema=ARROW)

        doc_ids, parts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(words.encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment(doc_ids, parts)
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield segment(doc_ids, parts)

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, SCHEMA)
        .write.parquet(path)
    )


ARROW = pa.schema(
    [
        ("task", pa.int32()),
        ("segment", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.binary())),
        ("bitmaps", pa.list_(pa.binary())),
        ("directories", pa.list_(pa.binary())),
    ]
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  Only one row per
    writing task is ordered in one place.
    """
    segments = spark.read.schema(SCHEMA).parquet(path)
    sizes = segments.groupBy("task").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "token_offsets")
    placed = segments.join(offsets, "task").select((F.col("offset") + F.col("first")).alias("first"), "doc_ids", "lengths", "levels", "bitmaps")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, lengths, levels, bitmaps = (batch.column(c)[row].as_py() for c in range(5))
                ids = memoryview(decode_levels(levels, bitmaps).tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                crcs = [crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + first), pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
