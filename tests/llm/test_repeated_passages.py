"""Repeated passages and suffix arrays against brute force.  All texts are made up for the test."""

import hashlib

import numpy as np
import pytest

from gridcast.llm import repeated_passages
from gridcast.llm.suffix_array import common_prefix, eight_bytes, suffix_array

SCHEMA = "doc_id long, text string, id long, mark long, keys long"


@pytest.mark.parametrize("letters", [1, 2, 3, 256])
def test_suffixes_are_in_order(letters):
    random = np.random.default_rng(letters)
    for n in [0, 1, 2, *random.integers(3, 80, 150)]:
        text = random.integers(0, letters, n).astype(np.uint8)
        if n % 2:
            text = np.tile(text[: max(1, n // 4)], 5)
        data, words = text.tobytes(), eight_bytes(text)
        order = suffix_array(text, words)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        if len(order) > 1:
            a, b = order[:-1].astype(np.int64), order[1:].astype(np.int64)
            shared = common_prefix(words, a, b, np.minimum(len(data) - np.maximum(a, b), 20))
            for i, j, n_shared in zip(a, b, shared):
                assert data[i : i + n_shared] == data[j : j + n_shared]
                assert n_shared == 20 or j + n_shared == len(data) or i + n_shared == len(data) or data[i + n_shared] != data[j + n_shared]


def brute_force(rows, length=50):
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - length + 1):
            passage = text[at : at + length]
            first[passage] = min(first.get(passage, i), i)
    out = []
    for (name, _), (i, text) in zip(rows, texts):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((name, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def removed(spark, rows):
    frame = spark.createDataFrame([(*r, 1, 1, 1) for r in rows], SCHEMA)
    found = repeated_passages.remove_repeats(frame).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    return [tuple(r) for r in found.collect()]


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(8)
    words = [f"w{n:x}é"[: random.integers(2, 6)] for n in random.integers(0, 1 << 20, 3000)]
    prose = lambda n: " ".join(random.choice(words, n))
    passages = [prose(n) for n in (9, 12, 14, 30, 200)]
    texts = [" ".join([prose(random.integers(0, 40)), passages[random.integers(5)], prose(random.integers(0, 40))]) for _ in range(120)]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 700, "ab" * 300, "\0" * 80, "\0" * 200, texts[3], texts[3], texts[4] + " ", "é" * 90]
    rows = [(int(i), t) for i, t in zip(random.permutation(len(texts)), texts)]
    return rows + [(None, texts[5]), (None, texts[5]), rows[6], (rows[7][0], texts[8])]


def test_repeats_equal_brute_force(spark, rows):
    assert sorted(removed(spark, rows), key=str) == sorted(brute_force(rows), key=str)


def test_frequent_hashes_give_the_same_result(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", 3)
    monkeypatch.setattr(repeated_passages, "HASHED_BYTES", 5000)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 3000)
    assert sorted(removed(spark, rows), key=str) == sorted(brute_force(rows), key=str)


def test_a_long_text_is_read_in_parts(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE", 500)
    text = np.random.default_rng(2).integers(0, 200, 3000).astype(np.uint8).tobytes()
    pieces = repeated_passages.pieces_of([b"short", text], 50)
    places = np.concatenate([np.arange(s, s + n) for s, n in zip(pieces.start, pieces.passages)])
    assert set(pieces.text) == {1} and places.tolist() == list(range(len(text) - 49))


def test_no_documents(spark):
    assert removed(spark, []) == []
