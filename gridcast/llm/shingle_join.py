"""Near-duplicate documents by Jaccard similarity of word shingles, with parity sketches.

A set's parity sketch has one bit for each possible hash value, flipped by
every shingle with that hash.  Sketches of two sets differ in at most as many
bits as the sets have shingles that are not shared, and similar sets share
almost all.  Cut into more parts than there may be differences, two similar
sets' sketches must agree on a whole part, so an equi-join on parts finds
every pair.  A part is stored as the exclusive or of its hashes.  A short
sketch of the same kind then rules out most pairs before sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.blocks import connect_within
from gridcast.llm.components import connected_components, local_roots
from gridcast.llm.hashing import U64, grouped, mix, word_hashes
from gridcast.llm.storage import Steps, stored

SKETCH_BITS = 2048
# Long sets fill a short sketch; this one still tells them apart before they are compared in full.
LONG_SKETCH_BITS = 1 << 15
# Rows compared with a whole block at once, and pairs turned into Python numbers at once.
LEFT_ROWS = 128
PAIRS_AT_ONCE = 10_000


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A-Z count as lower case.  A text with fewer words is one shingle; a text
    without words has none.
    """
    sets = []
    for _, group in grouped([(t or "").encode("utf-8", "replace").lower() for t in texts]):
        hashes, counts = word_hashes(group)
        for words in np.split(hashes, np.cumsum(counts)[:-1]):
            length = min(width, len(words))
            if not length:
                sets.append(words)
                continue
            shingles = words[: len(words) - length + 1] + U64(length)
            for k in range(1, length):
                shingles = mix(shingles) + words[k : len(words) - length + 1 + k]
            sets.append(np.unique(mix(shingles)))
    return sets


def most_different(shingles: int, percent: int) -> int:
    """How many shingles two sets with ``shingles`` in all may not share at a similarity of ``percent``."""
    return shingles * (100 - percent) // (100 + percent)


def size_bands(percent: int, most: int) -> list[int]:
    """First sizes of the bands: each is about half as wide again as the one before."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] + max(1, starts[-1] // 2))
    return starts


def part_keys(hashes: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """Keys of the sketch parts of one set, for every band that may hold a similar set at least as large.

    The number of parts in a band exceeds the differences allowed there, with
    some to spare: a set uses its empty parts, on which any two sets may
    agree, only when there are more of them than spare parts.
    """
    keys, size = [], len(hashes)
    band = int(np.searchsorted(bands, size, side="right")) - 1
    while bands[band] * percent <= size * 100:
        allowed = most_different(2 * (bands[band + 1] - 1), percent)
        parts = 1 if not allowed else allowed + 2 + -(-allowed * 3 // 20)
        part = ((hashes >> U64(32)) * U64(parts)) >> U64(32)
        first = np.flatnonzero(np.diff(part, prepend=part[0] + U64(1)))
        values, used = np.bitwise_xor.reduceat(hashes, first), part[first]
        if parts - len(used) >= parts - allowed:
            full = np.zeros(parts, dtype=U64)
            full[used.astype(np.int64)] = values
            values, used = full, np.arange(parts, dtype=U64)
        keys.append(mix(mix(values) + used * U64(1 << 20) + U64(band)))
        band += 1
    return np.concatenate(keys)


def parity_sketch(hashes: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """The parity of the hashes that fall on each of ``bits`` bits, a power of two."""
    counts = np.bincount((hashes & U64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def _signs(sketches: list[bytes]) -> np.ndarray:
    """One row of -1 and 1 for each sketch."""
    signs = np.unpackbits(np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(len(sketches), -1), axis=1).astype(np.float32)
    signs *= 2
    signs -= 1
    return signs


def may_link(sketches: list[bytes], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and distances of the pairs that sizes and short sketches do not rule out.

    ``left`` is taken some rows at a time, so that only the pairs found take memory.
    """
    others = _signs([sketches[i] for i in right]).T
    found = []
    for at in range(0, len(left), LEFT_ROWS):
        part = left[at : at + LEFT_ROWS]
        distance = (SKETCH_BITS - _signs([sketches[i] for i in part]) @ others) / 2
        a, b = sizes[part][:, None], sizes[right][None, :]
        possible = (distance <= (a + b) * (100 - percent) // (100 + percent)) & (np.minimum(a, b) * 100 >= np.maximum(a, b) * percent)
        if left is right:
            possible = np.triu(possible, 1 + at)
        x, y = np.nonzero(possible)
        found.append((part[x].astype(np.int32), right[y].astype(np.int32), distance[x, y]))
    x, y, distance = zip(*found) if found else ((np.zeros(0, np.int32),),) * 3
    return np.concatenate(x), np.concatenate(y), np.concatenate(distance)


def linked_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that tie together all places which any similar pairs tie together.

    The closest pairs come first, and a pair already tied is not compared.
    """
    sizes = np.array([len(s) for s in sets])
    a, b, distance = may_link([parity_sketch(s) for s in sets], sizes, left, right, percent)
    long = [np.frombuffer(parity_sketch(s, LONG_SKETCH_BITS), dtype=U64) for s in sets]
    order = np.argsort(distance, kind="stable")
    group, members, links = np.arange(len(sets)), {}, []
    for at in range(0, len(order), PAIRS_AT_ONCE):
        now = order[at : at + PAIRS_AT_ONCE]
        now = now[group[a[now]] != group[b[now]]]
        for x, y in zip(a[now].tolist(), b[now].tolist()):
            if group[x] == group[y] or np.bitwise_count(long[x] ^ long[y]).sum() > most_different(int(sizes[x] + sizes[y]), percent):
                continue
            both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                links.append((x, y))
                small, large = sorted((group[x], group[y]), key=lambda g: len(members.get(g, (g,))))
                moved = members.pop(small, [small])
                group[moved] = large
                members[large] = [*members.get(large, [large]), *moved]
    return links


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; a component is
    named by its smallest id.  Every link is found: parts of the sketches
    bring documents together, and whole sets decide.  Documents with equal
    sets are one from the start, so a group of copies costs one comparison.

    A text without words, or NULL, links with nothing.  Rows without an id,
    and rows that repeat one with another text, link like all others.
    """
    bands = size_bands(percent, 1 << 40)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = shingle_sets(part["text"].tolist(), width)
                yield pd.DataFrame(
                    {
                        "id": part["id"],
                        "named": part["named"],
                        "n": [len(s) for s in sets],
                        "content": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                        "sketch": [parity_sketch(s) if len(s) else None for s in sets],
                    }
                )

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                keys = [part_keys(s, percent, bands) if len(s) else s for s in shingle_sets(part["text"].tolist(), width)]
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), [len(k) for k in keys]), "key": np.concatenate(keys).view(np.int64)})

    steps = Steps(docs.sparkSession)
    texts = _with_row_ids(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    # pandas turns whole numbers beside NULL into fractions, which do not hold large ids, so ids travel as text.
    sketched = steps.write(
        texts.select("id", F.col("doc_id").cast("string").alias("named"), "text")
        .mapInPandas(sketch, "id long, named string, n long, content binary, sketch binary")
        .withColumn("doc_id", F.col("named").cast("long"))
        .drop("named"),
        "shingle_sketches",
    )
    classes = steps.write(
        sketched.where("n > 0").groupBy("content").agg(F.min("id").alias("first_id"), F.min("doc_id").alias("low_id")), "shingle_classes"
    )
    copies = steps.write(
        sketched.select("id", "content").join(classes, "content").where("id <> first_id").select("id").distinct(), "shingle_copies"
    )
    # Keys take more room than the texts, so they go straight into the shuffle.
    parts = texts.select("id", "text").join(copies, "id", "left_anti").mapInPandas(keys_of, "id long, key long")

    # Parts with the same members are compared once: a group is named by its members.
    same = Window.partitionBy("key")
    low, high = F.min("id").over(same), F.max("id").over(same)
    members = parts.select("id", low.alias("low"), high.alias("high"), F.bit_xor(F.xxhash64("id")).over(same).alias("all"))
    groups = steps.write(members.where("low < high").select(F.xxhash64("all", "low", "high").alias("members"), "id").distinct(), "shared_parts")
    short = sketched.select(F.col("id").alias("s_id"), "n", "sketch").where("n > 0").dropDuplicates(["s_id"])
    near = steps.write(groups.join(short, F.col("id") == F.col("s_id")).drop("s_id"), "shared_sketches")

    steps.remove("shared_parts")

    def likely(rows: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame | None:
        a, b, _ = may_link(rows["sketch"].tolist(), rows["n"].to_numpy(), left, right, percent)
        return _forest(rows["id"].to_numpy(), a, b)

    families = steps.write(
        connected_components(connect_within(near, "members", likely)).select(F.col("node").alias("f_id"), F.col("component").alias("family")),
        "likely_families",
    )
    steps.remove("shared_sketches")

    def linked(rows: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame | None:
        body = rows["text"].tolist()
        sets = [s for at in range(0, len(body), 100) for s in shingle_sets(body[at : at + 100], width)]
        links = linked_pairs(sets, left, right, percent)
        if not links:
            return None
        return _forest(rows["id"].to_numpy(), *np.array(links).T)

    # Texts compress in the shuffle and hashes do not, so sets are built where they are compared.
    in_families = texts.join(families, F.col("id") == F.col("f_id")).dropDuplicates(["id"]).select("family", "id", "text")
    links = connect_within(in_families, "family", linked, keys=families.select("family", F.col("f_id").alias("id")))
    labels = steps.write(connected_components(links), "document_components")
    known = classes.join(labels, F.col("first_id") == F.col("node"), "left").select("content", "low_id", F.coalesce("component", "first_id").alias("component"))
    lowest = known.groupBy("component").agg(F.min("low_id").alias("component_id"))
    return sketched.join(known.join(lowest, "component").select("content", "component_id"), "content", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _with_row_ids(texts: DataFrame) -> DataFrame:
    """``texts`` with an ``id`` that tells rows with different texts apart.

    It is the ``doc_id`` where that is unique, and a hash of id and text where it repeats or is NULL.
    """
    repeated = stored(texts.groupBy(F.col("doc_id").alias("again")).count().where("count > 1 OR again IS NULL").select("again", F.lit(True).alias("repeats")), "repeated_ids")
    if repeated.isEmpty():
        return texts.withColumn("id", F.col("doc_id"))
    own = F.when(F.col("repeats"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return texts.join(repeated, F.col("doc_id").eqNullSafe(F.col("again")), "left").select("doc_id", "text", own.alias("id"))


def _forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame | None:
    """A link to its root for each node that the pairs ``a``, ``b`` tie to another."""
    roots = local_roots(a, b, len(ids))
    tied = np.flatnonzero(roots != np.arange(len(ids)))
    return pd.DataFrame({"id": ids[tied], "root": ids[roots[tied]]}) if len(tied) else None
