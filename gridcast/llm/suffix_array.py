"""Suffix arrays of byte texts by induced sorting, with numpy.

A suffix is of the small kind if it is less than the one that starts after it.
Leftmost small positions cut a text into blocks.  Once the suffixes that start
at blocks are in order, one pass up and one pass down over the 256 buckets of
first bytes put all others in order; a step handles a whole bucket at once.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
# Past the end of every text.
END = 1 << 62


def small_kind(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is less than the one after it; the last one is not."""
    place = np.arange(len(text))
    place[:-1][text[:-1] == text[1:]] = len(text) - 1
    other = np.minimum.accumulate(place[::-1])[::-1]  # the end of each run of equal bytes
    less = np.append(text[:-1] < text[1:], False)
    return less[other]


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the order of the ``leftmost`` small ones."""
    order = np.empty(len(text), dtype=np.int32)
    ends = np.cumsum(np.bincount(text, minlength=256))
    heads = np.append(0, ends[:-1])
    large_ends = heads + np.bincount(text[~small], minlength=256)
    given = np.searchsorted(text[leftmost], np.arange(257))
    bytes_used = np.flatnonzero(ends > heads).tolist()

    # The byte before each suffix, 256 more if the suffix from there is of the small kind; 512 at the start of the text.
    ahead = np.append(512, text + 256 * small.astype(np.int16)).astype(np.int16)

    def before(found: np.ndarray, kind: bool) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """The suffixes one byte longer that are of ``kind``, by first byte, and the place of each byte's."""
        first = ahead[found]
        fits = np.flatnonzero(first >> 8 == kind)
        longer = found[fits] - 1
        first = first[fits].astype(np.uint8)
        counts = np.bincount(first, minlength=256)
        stops = np.cumsum(counts)
        return longer[np.argsort(first, kind="stable")], [(b, stops[b] - counts[b], stops[b]) for b in np.flatnonzero(counts).tolist()]

    filled = heads.copy()

    def append(found: np.ndarray) -> None:
        longer, parts = before(found, False)
        for b, start, stop in parts:
            order[filled[b] : filled[b] + stop - start] = longer[start:stop]
            filled[b] += stop - start

    append(np.array([len(text)]))
    for b in bytes_used:
        at = heads[b]
        while at < filled[b]:
            at, now = filled[b], order[at : filled[b]]
            append(now)
        append(leftmost[given[b] : given[b + 1]])

    filled = ends.copy()

    def prepend(found: np.ndarray) -> None:
        longer, parts = before(found, True)
        for b, start, stop in parts:
            order[filled[b] - (stop - start) : filled[b]] = longer[start:stop][::-1]
            filled[b] -= stop - start

    for b in reversed(bytes_used):
        at = ends[b]
        while at > filled[b]:
            at, now = filled[b], order[filled[b] : at][::-1]
            prepend(now)
        prepend(order[heads[b] : large_ends[b]][::-1])
    return order


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros after the end."""
    words = np.zeros(len(text) + 8, dtype=U64)
    words[: len(text)] = text
    for width in (1, 2, 4):
        words[:-width] = (words[:-width] << U64(8 * width)) | words[width:]
    return words


def common_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes ``a`` and ``b`` have in common from their start, up to ``most``."""
    found = most.copy()
    live = np.flatnonzero(most > 0)
    at = 0
    while len(live):
        differ = words[np.minimum(a[live] + at, len(words) - 1)] ^ words[np.minimum(b[live] + at, len(words) - 1)]
        ended = live[differ != 0]
        equal = sum((differ[differ != 0] < U64(1 << (8 * k))).astype(np.int64) for k in range(1, 8))
        found[ended] = np.minimum(at + equal, most[ended])
        at += 8
        live = live[differ == 0]
        live = live[most[live] > at]
    return found


def _order_blocks(ranks: np.ndarray, starts: np.ndarray, blocks: int, depth: int) -> np.ndarray:
    """The order of the suffixes at ``starts``, given how many are less than each in their first ``blocks`` blocks.

    Those that tie are ranked by twice as many blocks, unless these blocks
    already reach over ``depth`` bytes, and so on until no tie is left.
    """
    place = np.arange(len(ranks))
    reach = np.append(starts, END)[np.minimum(place + blocks, len(ranks))] - starts
    tied = np.flatnonzero((np.bincount(ranks)[ranks] > 1) & (reach < depth))
    if not len(tied):
        return np.argsort(ranks)
    both = (ranks[tied] << 32) | ranks[tied + blocks]
    order = np.argsort(both)
    both = both[order]
    first = lambda values: np.maximum.accumulate(np.where(np.append(True, values[1:] != values[:-1]), place[: len(values)], 0))
    ranks = ranks.copy()
    ranks[tied[order]] = (both >> 32) + first(both) - first(both >> 32)
    return _order_blocks(ranks, starts, 2 * blocks, depth)


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in order; with ``depth``, in order of that many first bytes."""
    if not len(text):
        return np.zeros(0, dtype=np.int32)
    small = small_kind(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(starts) < 2:
        return induce(text, small, starts)
    is_start = np.zeros(len(text), dtype=bool)
    is_start[starts] = True
    blocks = induce(text, small, starts[np.argsort(text[starts], kind="stable")])
    blocks = blocks[is_start[blocks]].astype(np.int64)
    # A block reaches to the first byte of the next one; the last is like no other.
    length = np.zeros(len(text), dtype=np.int64)
    length[starts] = np.diff(starts, append=2 * len(text)) + 1
    a, b = blocks[:-1], blocks[1:]
    size = np.where(length[a] == length[b], length[a], 0)
    new = (size == 0) | (common_prefix(words, a, b, size) < size)
    ranks = np.zeros(len(text), dtype=np.int64)
    ranks[blocks[1:]] = np.maximum.accumulate(np.where(new, np.arange(1, len(blocks)), 0))
    return induce(text, small, starts[_order_blocks(ranks[starts], starts, 1, depth or END - len(text))])
