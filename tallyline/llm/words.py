"""Words and word sequences of many texts at once, hashed with numpy inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All hashes are 64-bit and depend on the words alone, so equal word
sequences get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which keeps the arrays in the CPU cache.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All of ASCII but letters and digits.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LETTERS = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of several texts; text i owns the words first[i] up to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base % 2**64, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    return _power_tables(1 << max(18, int(n).bit_length()))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values))[0][: len(values)], out=sums[1:])
    return sums


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, separators: np.ndarray = _SPACE) -> Words:
    """Words of the texts that lie in ``data`` from offsets[i] to offsets[i + 1].

    ``fold_case`` gives words that differ only in the case of A-Z the same hash. ``separators``
    tells for each byte whether it ends a word.
    """
    inside = ~separators[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = inside
    follows[offsets] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[:-1] = inside
    goes_on[offsets] = False
    ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
    sums = _prefix_sums((_FOLDED if fold_case else _LETTERS)[data])
    hashes = (sums[ends] - sums[starts]) * _powers(len(data))[1][starts]
    return Words(starts, ends, np.searchsorted(starts, offsets), mix(hashes))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the position of its first word."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    sums = _prefix_sums(hashes)
    runs = len(hashes) - length + 1
    return mix((sums[length:] - sums[:runs]) * _powers(runs)[1][:runs])


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string array between texts: (from row, to row, bytes, offsets) of each slice.

    A slice has at most ``max_bytes`` bytes or is one longer text. Nulls are empty texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        to = min(to, len(texts))
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
