"""Hashes of the words and character groups of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SLICE = 1 << 20
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_powers = [np.ones(1, dtype=U64), np.ones(1, dtype=U64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to ``n``."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, SLICE) + 1, base, dtype=U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit moves every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def grouped(texts: Sequence[bytes], size: int = SLICE) -> Iterator[tuple[int, Sequence[bytes]]]:
    """``texts`` in order, as groups of about ``size`` bytes, each with the place of its first text."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield first, texts[first : i + 1]
            first, total = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``span_hashes`` reads the hash of any part of ``data`` (bytes)."""
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum((data.astype(U64) + U64(1)) * power[: len(data)], out=sums[1:])
    return sums, inverse


def span_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its stop, the same wherever they stand."""
    at, inverse = sums
    return mix((at[stops] - at[starts]) * inverse[: len(at)][starts])


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (run without ASCII white space) of ``texts``, and the words in each text.

    A word's hash is a polynomial of its bytes, read from one running sum
    over all bytes.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths + 1)
    inside = ~WHITE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=U64)
    word = at = 0
    while word < len(starts):
        last = max(word + 1, int(np.searchsorted(stops, starts[word] + SLICE, side="right")))
        at, stop = starts[word], stops[last - 1]
        power, inverse = _power_tables(int(stop - at))
        sums = np.zeros(stop - at + 1, dtype=U64)
        np.cumsum((data[at:stop].astype(U64) + U64(1)) * power[: stop - at], out=sums[1:])
        a, b = starts[word:last] - at, stops[word:last] - at
        hashes[word:last] = mix((sums[b] - sums[a]) * inverse[a])
        word = last
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return hashes, counts


def gram_counts(texts: Sequence[str], bits: int = 12, letters: int = 3) -> np.ndarray:
    """How often each hashed word and each group of ``letters`` neighbouring bytes occurs, one row per text.

    The first ``2**bits`` columns count words, the next as many count groups;
    the first column of all counts words that repeat the word before them.
    """
    size = 1 << bits
    counts = np.zeros((len(texts), 2 * size), dtype=np.float32)
    shift = U64(64 - bits)
    for first, group in grouped([t.encode("utf-8", "replace") for t in texts]):
        hashes, words = word_hashes(group)
        owner = np.repeat(np.arange(len(group)), words)
        place = (hashes >> shift).astype(np.int64)
        place[place == 0] = 1
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        rows = counts[first : first + len(group)]
        rows[:, :size] += np.bincount(owner * size + place, minlength=len(group) * size).reshape(-1, size)
        rows[:, 0] += np.bincount(owner[again], minlength=len(group))
        pad = b"\n" * letters
        data = np.frombuffer(pad.join(group) + pad, dtype=np.uint8)
        lengths = np.fromiter(map(len, group), dtype=np.int64, count=len(group))
        owner = np.repeat(np.arange(len(group)), lengths + letters)
        for at in range(0, len(data) - letters, SLICE):
            part = data[at : at + SLICE + letters - 1].astype(np.uint32)
            n = len(part) - letters + 1
            codes = part[:n].copy()
            for k in range(1, letters):
                codes = (codes << np.uint32(8)) | part[k : k + n]
            place = ((codes * np.uint32(2654435769)) >> np.uint32(32 - bits)).astype(np.int64)
            rows[:, size:] += np.bincount(owner[at : at + n] * size + place, minlength=len(group) * size).reshape(-1, size)
    return counts
