"""Words and runs of consecutive words of many texts at once, as 64-bit hashes.

Words are maximal runs of bytes other than space and ASCII control white space
(tab to carriage return).  All functions work on the UTF-8 bytes of a whole
batch of texts with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablecheck.llm.tasks import text_bytes

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = 0xD6E8FEB86659FD93
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0..n-1 modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts: where each begins and ends in the bytes,
    its hash, and for each text the index of its first word (plus one end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on.  Windows of one
        length are put together from two of half that length.  Entries whose
        window passes the end of the batch are absent; see ``inside``."""
        return _windows(self.hashes, length)

    def inside(self, length: int) -> np.ndarray:
        """Indices of words from which ``length`` words follow in their own text."""
        counts = np.diff(self.bounds)
        n = max(0, len(self.hashes) - length + 1)
        left = np.repeat(self.bounds[1:], counts)[:n] - np.arange(n)
        return np.flatnonzero(left >= length)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Index of the text that holds each of the given words."""
        return np.searchsorted(self.bounds, words, "right") - 1


def _windows(hashes: np.ndarray, length: int) -> np.ndarray:
    if length == 1 or len(hashes) < length:
        return hashes if length == 1 else hashes[:0]
    half = length // 2
    part = _windows(hashes, half)
    n = len(hashes) - length + 1
    out = part[:n] + part[half:half + n] * np.uint64(pow(_WORD_BASE, half, 2**64))
    if length % 2:
        out += hashes[length - 1:] * np.uint64(pow(_WORD_BASE, length - 1, 2**64))
    return out


def words_of(texts: pa.Array) -> Words:
    """Find and hash the words of a string column without nulls."""
    data, offsets = text_bytes(texts)
    inside = _IN_WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside]) & ~first
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.concatenate([inside[1:], [False]]) & ~first[1:] if len(data) else inside
    ends = np.flatnonzero(inside & ~after) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(data))[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))
