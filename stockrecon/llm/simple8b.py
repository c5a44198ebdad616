"""Simple-8b packing of unsigned integers into 64-bit words.

The top four bits of a word, its selector, say how many integers share the other 60 bits and
how wide each is.  Selector 0 is an escape for integers of more than 60 bits: the word holds
the place of the integer in a list after the last word.  All steps but the walk from word to
word are numpy operations over the whole block.
"""

from __future__ import annotations

import numpy as np

# Integers in a word and bits for each, by selector from 1.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
LIMITS = np.array([1 << bits for _, bits in LAYOUTS], np.uint64)
COUNTS, BITS = np.array([(1, 60), *LAYOUTS]).T
SMALL = np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, int]:
    """Words and escaped integers as little-endian bytes, and the number of words."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return b"", 0
    # The narrowest layout that fits each integer.
    width = SMALL[values] if values.max() < len(SMALL) else np.searchsorted(LIMITS, values, "right").astype(np.uint8)
    take, selector = np.ones(n, np.uint8), np.full(n, len(LAYOUTS), np.uint8)
    widest, size = width, 1  # of the next `size` integers, from each place
    for at in range(len(LAYOUTS) - 2, -1, -1):
        count = LAYOUTS[at][0]
        if count > n:
            break
        while size < count:
            step = min(size, count - size)
            widest, size = np.maximum(widest[:-step], widest[step:]), size + step
        fits = widest <= at
        np.putmask(take[:len(fits)], fits, count)
        np.putmask(selector[:len(fits)], fits, at + 1)
    steps, starts, i = take.tobytes(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts)
    chosen = np.where(width[starts] == len(LAYOUTS), 0, selector[starts])
    counts, bits = COUNTS[chosen], BITS[chosen]
    shift = (np.arange(n) - np.repeat(starts, counts)) * np.repeat(bits, counts)
    words = np.add.reduceat(values << shift.astype(np.uint64), starts) | chosen.astype(np.uint64) << np.uint64(60)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return np.concatenate([words, values[starts[escaped]]]).astype("<u8").tobytes(), len(words)


def unpack(packed: bytes, n_words: int) -> np.ndarray:
    """The integers of ``pack``."""
    both = np.frombuffer(packed, "<u8")
    words, escaped = both[:n_words], both[n_words:]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts, bits = COUNTS[chosen], BITS[chosen]
    ends = np.cumsum(counts)
    width = np.repeat(bits, counts)
    shift = (np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)) * width
    values = np.repeat(words, counts) >> shift.astype(np.uint64) & (np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)
    own = np.flatnonzero(chosen == 0)
    values[ends[own] - 1] = escaped[words[own].astype(np.int64)]
    return values
