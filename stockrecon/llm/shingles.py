"""Hashes of words and of word runs for a whole column of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockrecon.llm.columns import flat, spread

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
# ASCII letters and digits, and every byte of other scripts, belong to words.
IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base^0 ... base^n modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        factors = np.full(max(n + 1, 1 << 20), base & MASK, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for every run: equal runs have equal hashes wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[:len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * powers(len(data), pow(BASE, -1, 1 << 64))[starts] + (ends - starts).astype(np.uint64))


def equal_runs(a: np.ndarray, a_starts: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_starts: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Whether the n-th run of ``a`` has the same bytes as the n-th run of ``b``, for every n."""
    sizes = np.where(a_sizes == b_sizes, a_sizes, 0)
    differ = np.concatenate([[0], np.cumsum(a[spread(a_starts, sizes)] != b[spread(b_starts, sizes)])])
    ends = np.cumsum(sizes)
    return (a_sizes == b_sizes) & (differ[ends] == differ[ends - sizes])


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end; no word crosses a text's end."""
    inside = IN_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~cut[1:] if len(data) else inside
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words without regard to case, the n + 1 word offsets of the texts, and where each word starts and ends in bytes.

    A text that changes its size in lower case (a few letters do) keeps its letters outside ASCII.
    """
    column = pc.fill_null(column, "")
    lower = pc.utf8_lower(column)
    data, offsets = flat(pc.if_else(pc.equal(pc.binary_length(lower), pc.binary_length(column)), lower, pc.ascii_lower(column)))
    starts, ends = word_runs(data, offsets)
    return run_hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words in each text, and their n + 1 offsets.

    A text with fewer words, but at least one, has one shingle of them all.
    """
    n = np.diff(offsets)
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(hashes) + 1, np.uint64)
    for j in range(size):
        out = out * np.uint64(BASE) + padded[j:j + len(out)]
    for i in np.flatnonzero((n > 0) & (n < size)):
        h = 0
        for w in hashes[offsets[i]:offsets[i + 1]].tolist():
            h = (h * BASE + w) & MASK
        out[offsets[i]] = h
    return mix(out[spread(offsets[:-1], counts)]), np.concatenate([[0], np.cumsum(counts)])


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least in some window of ``width`` places."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least, size = hashes, 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    # Of the windows around such a place, the largest minimum is its own hash.
    none = np.zeros(width - 1, np.uint64)
    most, size = np.concatenate([none, least, none]), 1
    while size < width:
        step = min(size, width - size)
        most, size = np.maximum(most[:-step], most[step:]), size + step
    return np.flatnonzero(most == hashes)
