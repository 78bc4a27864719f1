"""Passages that an earlier document already has, found with suffix arrays over shards.

A passage is a string of ``length`` bytes.  Each is dealt by the least hash
among the ``GRAM``-byte strings in it, so equal passages meet wherever they
stand, and neighbouring passages with the same least hash travel as one piece
of text.  Only pieces whose least hash occurs in several documents travel.  A
shard of distinct pieces is sorted by its suffix array, and the common
prefixes of neighbours tell which passages are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import SLICE, U64, grouped, mix, running_sums, span_hashes
from gridcast.llm.storage import Steps, stored
from gridcast.llm.suffix_array import common_prefix, eight_bytes, suffix_array

GRAM = 20
# Passages in one piece; a longer run of passages with one least hash becomes several pieces.
MOST_PASSAGES = 64
# Bytes of text for each shard of hashes, and of pieces for each suffix array.
HASHED_BYTES = 1 << 25
SORTED_BYTES = 1 << 19
# A least hash with more distinct pieces than this has them compared passage by passage, without a common task.
MOST_PIECES = 10_000
LAST_ID = (1 << 63) - 1


class Pieces(NamedTuple):
    """Runs of neighbouring passages with the same least hash: where they stand, how many, and a hash of their text."""

    text: np.ndarray
    start: np.ndarray
    passages: np.ndarray
    key: np.ndarray
    content: np.ndarray


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Texts in parts of bounded size that overlap so that each passage is in one of them."""
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), SLICE):
            yield i, at, text[at : at + SLICE + length - 1] if len(text) > SLICE else text


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def pieces_of(texts: list[bytes], length: int) -> Pieces:
    """All passages of ``texts`` in pieces, in order."""
    found = []
    parts = list(_parts(texts, length))
    for first, group in grouped([p[2] for p in parts]):
        data = np.frombuffer(b"".join(group), dtype=np.uint8)
        sizes = np.fromiter(map(len, group), dtype=np.int64, count=len(group))
        ends = np.cumsum(sizes)
        sums = running_sums(data)
        n = len(data) - GRAM + 1
        least = _least(span_hashes(sums, slice(0, n), slice(GRAM, None)), length - GRAM + 1)
        new = np.append(True, least[1:] != least[:-1])
        new[ends[:-1]] = True
        new[ends[:-1] - length + 1] = True
        start = np.flatnonzero(new)
        passages = np.diff(start, append=len(least))
        part = np.searchsorted(ends, start, side="right")
        inside = start + length <= ends[part]
        start, passages, part = start[inside], passages[inside], part[inside]
        pieces = -(-passages // MOST_PASSAGES)
        if pieces.max(initial=1) > 1:
            place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, passages, part = (np.repeat(x, pieces) for x in (start, passages, part))
            start, passages = start + place * MOST_PASSAGES, np.minimum(passages - place * MOST_PASSAGES, MOST_PASSAGES)
        texts_of, offsets = (np.array([p[k] for p in parts[first : first + len(group)]]) for k in (0, 1))
        content = span_hashes(sums, start, start + passages + length - 1)
        found.append((texts_of[part], start - (ends - sizes)[part] + offsets[part], passages, least[start], content))
    if not found:
        return Pieces(*(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, U64, U64)))
    return Pieces(*map(np.concatenate, zip(*found)))


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers with their first bytes together, then their second, and so on: the high ones compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, list[bytes]]:
    return batch.column("id").to_numpy(), batch.column("text").cast(pa.binary()).to_pylist()


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def shared_keys(docs: DataFrame, length: int, shards: int) -> DataFrame:
    """``id, key`` of the least hashes of each document that another document has too.

    Hashes that a batch finds in several of its documents are known to be
    shared; of such a hash the batch asks its shard only once, so no shard
    gets more than one question for each batch about a frequent one.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = _texts(batch)
            pieces = pieces_of(texts, length)
            if not len(pieces.key):
                continue
            order = np.lexsort((ids[pieces.text], pieces.key))
            key, own = pieces.key[order], ids[pieces.text[order]]
            new_key = np.append(True, key[1:] != key[:-1])
            new = new_key | np.append(True, own[1:] != own[:-1])
            key, own, new_key = key[new], own[new], new_key[new]
            first = np.flatnonzero(new_key)
            several = np.diff(first, append=len(key)) > 1
            known = np.repeat(several, np.diff(first, append=len(key)))
            asked, about, shared = key[first], own[first], several
            shard = (asked % U64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            groups = np.split(order, cuts[1:])
            yield _batch(
                "shard known keys ids shared",
                shard[order][cuts],
                np.zeros(len(groups), dtype=bool),
                [asked[g].tobytes() for g in groups],
                [_planes(about[g]) for g in groups],
                [shared[g].tobytes() for g in groups],
            )
            if known.any():
                key, own = key[known], own[known]
                parts = [slice(a, a + 10_000) for a in range(0, len(key), 10_000)]
                yield _batch(
                    "shard known keys ids shared",
                    (np.arange(len(parts)) + int(key[0] % U64(shards))) % shards,
                    np.ones(len(parts), dtype=bool),
                    [key[p].tobytes() for p in parts],
                    [_planes(own[p]) for p in parts],
                    [b""] * len(parts),
                )

    def answer(table: pa.Table) -> pa.Table:
        known = table.column("known").to_numpy()
        keys, ids, shared = (table.column(c).to_pylist() for c in ("keys", "ids", "shared"))
        join = lambda parts, wanted, kind: np.frombuffer(b"".join(p for p, k in zip(parts, known) if k == wanted), dtype=kind)
        told_ids = [_from_planes(i) for i, k in zip(ids, known) if k]
        told = np.concatenate([*told_ids, np.zeros(0, np.int64)]), join(keys, True, np.int64)
        key, flag = join(keys, False, np.int64), join(shared, False, bool)
        own = np.concatenate([*(_from_planes(i) for i, k in zip(ids, known) if not k), np.zeros(0, np.int64)])
        order = np.lexsort((own, key))
        key, own, flag = key[order], own[order], flag[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        if len(first):
            sizes = np.diff(first, append=len(key))
            found = np.logical_or.reduceat(flag, first) | (own[first] != own[first + sizes - 1])
            new = np.repeat(found, sizes) & ~flag
            told = np.concatenate([told[0], own[new]]), np.concatenate([told[1], key[new]])
        return pa.table({"id": told[0], "key": told[1]})

    asked = docs.select("id", "text").mapInArrow(ask, "shard long, known boolean, keys binary, ids binary, shared binary")
    return asked.groupBy("shard").applyInArrow(answer, "id long, key long")


def cut_pieces(docs: DataFrame, length: int) -> DataFrame:
    """``key, content, id, mark, start, passages, once, text`` of the pieces whose key is among the document's ``keys``.

    Of the pieces of a batch with the same content only the one with the
    smallest id has its text; ``once`` says that there is no other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = _texts(batch)
            pieces = pieces_of(texts, length)
            keys = batch.column("keys")
            mine = np.repeat(np.arange(len(ids)), np.diff(keys.offsets.to_numpy()))
            in_text = lambda key, text: mix(key ^ mix(text.astype(U64)))
            wanted = np.isin(in_text(pieces.key, pieces.text), in_text(keys.flatten().to_numpy().view(U64), mine))
            text, start, passages, key, content = (c[wanted] for c in pieces)
            order = np.lexsort((ids[text], content, key))
            first = np.flatnonzero(np.append(True, (np.diff(key[order]) != 0) | (np.diff(content[order]) != 0))[: len(key)])
            has_text, once = np.zeros((2, len(key)), dtype=bool)
            has_text[order[first]] = True
            once[order[first]] = np.diff(first, append=len(key)) == 1
            bodies = [texts[t][s : s + p + length - 1] if h else None for t, s, p, h in zip(text.tolist(), start.tolist(), passages.tolist(), has_text.tolist())]
            yield _batch(
                "key content id mark start passages once text",
                key.view(np.int64), content.view(np.int64), ids[text], batch.column("mark").to_numpy()[text], start, passages, once, pa.array(bodies, pa.binary()),
            )

    return docs.mapInArrow(cut, "key long, content long, id long, mark long, start long, passages long, once boolean, text binary")


def first_ids(pieces: pa.Table, length: int) -> pa.Table:
    """``key, content, offset, passages, first_id``: the smallest id with each passage, by the suffix array of all pieces.

    Passages that only one document has are left out.
    """
    key, content, ids, once = (pieces.column(c).to_numpy() for c in ("key", "content", "id", "once"))
    order = np.lexsort((ids, content, key))
    distinct = np.flatnonzero(np.append(True, (np.diff(key[order]) != 0) | (np.diff(content[order]) != 0)))
    alone = (np.diff(distinct, append=len(order)) == 1) & once[order[distinct]]
    order = order[distinct]
    key, content, ids = key[order], content[order], ids[order]
    bodies = pieces.column("text").take(pa.array(order)).to_pylist()
    text = np.frombuffer(b"\0".join(bodies) + b"\0", dtype=np.uint8)
    sizes = np.fromiter(map(len, bodies), dtype=np.int64, count=len(bodies)) + 1
    starts = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(bodies)), sizes)
    is_passage = np.arange(len(text)) - starts[piece] + length < sizes[piece]
    words = eight_bytes(text)
    passages = suffix_array(text, words, depth=length)
    passages = passages[is_passage[passages]].astype(np.int64)
    # The prefix that each passage shares with the one before it in order, put back in the order of the text.
    shared = np.zeros(len(text), dtype=np.int64)
    shared[passages[1:]] = common_prefix(words, passages[:-1], passages[1:], np.full(len(passages) - 1, length))
    groups = np.flatnonzero(shared[passages] < length)
    least = np.minimum.reduceat(ids[piece[passages]], groups)
    first = np.full(len(text), -1, dtype=np.int64)
    first[passages] = np.repeat(least, np.diff(groups, append=len(passages)))
    places = np.flatnonzero(is_passage)
    new = np.append(True, (np.diff(first[places]) != 0) | (np.diff(piece[places]) != 0))
    runs = np.diff(np.flatnonzero(new), append=len(places))
    at = places[new]
    told = ~alone[piece[at]] | (first[at] < ids[piece[at]])
    at, runs = at[told], runs[told]
    return pa.table(
        {
            "key": key[piece[at]],
            "content": content[piece[at]],
            "offset": at - starts[piece[at]],
            "passages": runs,
            "first_id": first[at],
        }
    )


def _compare_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """The smallest id with each passage of ``pieces``, which have their text.

    The frequent keys are written first: while they are few, joins with them don't shuffle the pieces.
    """
    schema = "key long, content long, offset long, passages long, first_id long"
    counts = pieces.groupBy(F.col("key").alias("frequent")).agg(F.count(F.lit(1)).alias("n"))
    frequent = stored(counts.where(F.col("n") > MOST_PIECES).drop("n"), "frequent_hashes")
    match = F.col("key") == F.col("frequent")
    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(size // SORTED_BYTES + 1))
    sorted_together = (
        pieces.join(frequent, match, "left_anti").select("key", "content", "id", "once", "text", shard.alias("shard")).groupBy("shard").applyInArrow(lambda t: first_ids(t, length), schema)
    )
    single = pieces.join(frequent, match, "left_semi").select(
        "key", "content", "id", "text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passages") - 1)).alias("offset")
    ).select("key", "content", "id", "offset", F.substring("text", (F.col("offset") + 1).cast("int"), F.lit(length)).alias("passage"))
    least = single.groupBy(F.col("passage").alias("same")).agg(F.min("id").alias("first_id"))
    one_by_one = single.join(least, F.col("passage") == F.col("same")).select("key", "content", "offset", F.lit(1).cast("long").alias("passages"), "first_id")
    return sorted_together.union(one_by_one.distinct())


def mark_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, spans`` for every row of ``docs``: ``text`` in UTF-8, and the passages that start in a document with a smaller id.

    ``spans`` are ``(start, passages)``: so many neighbouring passages of
    ``length`` bytes begin there.  They are not merged or sorted.  Passages are
    those of the given texts, not of what is left once others are removed.

    A NULL text is empty and has none.  A NULL id counts as larger than all
    others.  Rows with equal ids don't count against each other.  Other columns are ignored.
    """
    steps = Steps(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    ).withColumn("mark", F.xxhash64("text"))
    named = steps.write(texts.select("id", "mark", F.octet_length("text").cast("long").alias("size"), F.sha2("text", 256).alias("same")), "text_digests")
    size = named.agg(F.sum("size")).first()[0] or 0
    # Every passage of a whole copy is repeated: only its first document is searched.
    originals = named.groupBy("same").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = steps.write(named.join(originals, "same").where("first_id < id").select("id", "mark", "size").distinct(), "whole_copies")
    others = named.join(copies, ["id", "mark"], "left_anti").select("id").distinct()
    keys = shared_keys(texts, length, size // HASHED_BYTES + 1).groupBy("id").agg(F.collect_set("key").alias("keys"))
    keys = steps.write(keys.join(others, "id", "left_semi"), "shared_hashes")
    pieces = steps.write(cut_pieces(texts.join(keys, "id").select("id", "mark", "text", "keys"), length), "shared_pieces")
    steps.remove("shared_hashes", "text_digests")
    first = steps.write(_compare_pieces(pieces.where("text IS NOT NULL"), length), "first_documents")
    found = pieces.select("key", "content", "id", "mark", "start").join(first, ["key", "content"]).where("first_id < id")
    whole = copies.where(F.col("size") >= length).select("id", "mark", F.lit(0).cast("long").alias("start"), (F.col("size") - length + 1).alias("passages"))
    spans = (
        found.select("id", "mark", (F.col("start") + F.col("offset")).alias("start"), "passages")
        .union(whole)
        .groupBy(F.col("id").alias("of_id"), F.col("mark").alias("of_mark"))
        .agg(F.collect_list(F.struct("start", "passages")).alias("spans"))
    )
    spans = steps.write(spans, "repeated_spans")
    steps.remove("shared_pieces", "first_documents", "whole_copies")
    return texts.join(spans, (F.col("id") == F.col("of_id")) & (F.col("mark") == F.col("of_mark")), "left").select("doc_id", "text", "spans")


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    ``kept`` holds the bytes of the text that no passage of an earlier
    document covers (see ``mark_repeats``), ``n_spans`` counts the gaps.  A
    gap may cut a character of several bytes, so ``kept`` is binary.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                kept, end, gaps, at = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["start"] + s["passages"] + length - 1) for s in spans or ()):
                    if start > end or not gaps:
                        gaps += 1
                        kept.append(text[at:start])
                    end = at = max(end, stop)
                kept = b"".join([*kept, text[at:]])
                rows.append((kept, len(text), len(text) - len(kept), gaps, sha256(kept).hexdigest()))
            yield _batch("doc_id kept n_bytes n_removed n_spans kept_sha256", batch.column("doc_id"), *(zip(*rows) if rows else [()] * 5))

    marked = mark_repeats(docs, length, id_col, text_col)
    return marked.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
