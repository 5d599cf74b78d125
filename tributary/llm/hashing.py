"""Hashes of words and byte ranges, computed for whole batches of texts with numpy.

A range of bytes is hashed as a polynomial over random values of its bytes,
modulo 2**64, so that any range follows from two running sums. Work goes in
segments of bounded size, whatever the length of a text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)
#: The space and the control characters from tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random odd value for each byte, and for each byte with A to Z lower-cased."""
    values = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + _ONE
    lower = np.arange(256)
    lower[65:91] += 32
    return values, values[lower]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    size = 1 << max(size - 1, SEGMENT).bit_length()
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums from which ``range_hashes`` takes the hash of any range of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_tables()[int(lower)][data] * powers(len(data) + 1)[0][:len(data)], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges from ``starts`` up to ``ends``; equal bytes give equal hashes wherever they stand."""
    plain = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mixed(plain + (ends - starts).astype(np.uint64))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts (or of bytes), one after the other, and where each begins, with the end. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column of texts, and the index in it at which each text's words begin, with the end."""
    data, at = utf8(texts)
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    found, begins = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    left = 0
    while left < len(data):
        right = min(left + SEGMENT, len(data))
        # End at a text's end, or else at a separator, so that no word is cut.
        while right < len(data):
            text = np.searchsorted(at, right, side="right") - 1
            if at[text] > left:
                right = int(at[text])
                break
            gaps = np.flatnonzero(~inside[data[left:right]])
            if len(gaps):
                right = left + int(gaps[-1]) + 1
                break
            right = min(right + SEGMENT, int(at[text + 1]))
            if right == at[text + 1]:
                break
        part = data[left:right]
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = inside[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[at[np.searchsorted(at, left):np.searchsorted(at, right, side="right")] - left] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        found.append(range_hashes(running_sums(part, lower), starts, ends))
        begins.append(starts + left)
        left = right
    return np.concatenate(found), np.searchsorted(np.concatenate(begins), at)


def shingle_sets(texts: pa.Array, width: int, lower: bool = True) -> list[np.ndarray]:
    """For each text the sorted, distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words, at = word_hashes(texts, lower)
    factors = [np.uint64(pow(_BASE, k + 1, 2**64)) for k in range(width)]
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k, factor in enumerate(factors):
        runs += words[k:k + len(runs)] * factor
    runs = mixed(runs)
    sets = []
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= width:
            sets.append(np.unique(runs[begin:end - width + 1]))
        elif end > begin:
            whole = sum((int(w) * int(f) for w, f in zip(words[begin:end], factors)), end - begin) % 2**64
            sets.append(mixed(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
