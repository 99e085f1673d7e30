"""A compressed full-text index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

# Words that a probe looks up after a match has stopped.
PROBE_WORDS = 3
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletMatrix:
    """Counts of a symbol in any prefix of an integer sequence, from one bit vector per level."""

    def __init__(self, values: np.ndarray, levels: int):
        self.length, self.levels = len(values), levels
        self.bits, self.counts, self.zeros = [], [], []
        for level in range(levels - 1, -1, -1):
            bit = ((values >> level) & 1).astype(bool)
            padded = np.zeros((len(bit) // 64 + 1) * 64, bool)
            padded[: len(bit)] = bit
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=counts[1:])
            self.bits.append(packed)
            self.counts.append(counts)
            self.zeros.append(int(len(bit) - bit.sum()))
            values = np.concatenate([values[~bit], values[bit]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the prefix up to ``at`` ends among the symbols' own stretches of the last level."""
        for level in range(self.levels):
            block = at >> 6
            ones = self.counts[level][block] + np.bitwise_count(self.bits[level][block] & _BELOW[at & 63])
            at = np.where(symbols & (1 << (self.levels - 1 - level)), self.zeros[level] + ones, at - ones)
        return at


class FmIndex:
    """Index of several word sequences, each of which belongs to an owner.

    ``words`` holds the sequences one after another, with ``sizes`` words each. Suffixes are
    sorted by their first ``depth`` words, so patterns may have up to ``depth`` words.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, owners: np.ndarray, depth: int):
        alphabet, symbols = np.unique(words, return_inverse=True)
        ends = np.cumsum(sizes)
        text = np.zeros(len(words) + len(sizes), np.int64)
        inner = np.ones(len(text), bool)
        inner[ends + np.arange(len(sizes))] = False
        text[inner] = symbols + 1
        self.symbols, self.inner = text, inner
        suffixes = self._suffix_array(text, depth)
        self.first = np.searchsorted(np.sort(text), np.arange(len(alphabet) + 2))
        levels = max(1, int(len(alphabet)).bit_length())
        self.matrix = WaveletMatrix(text[suffixes - 1], levels)
        self.origin = self.matrix.place(np.arange(len(alphabet) + 1), np.zeros(len(alphabet) + 1, np.int64))
        self.least = [np.repeat(owners, sizes + 1)[suffixes]]
        while (1 << len(self.least)) <= len(text):
            step, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
        rank, width = text, 1
        while True:
            after = np.zeros(len(text), np.int64)
            after[:-width] = rank[width:] if width < len(text) else 0
            key = rank * (int(rank.max()) + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1])))
            width *= 2
            if width >= depth or width >= len(text) or rank[order[-1]] == len(text) - 1:
                return order

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with one more symbol in front."""
        both = self.matrix.place(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        shift = self.first[symbols] - self.origin[symbols]
        return both[: len(low)] + shift, both[len(low) :] + shift

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner in each non-empty suffix range."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level).tolist():
            own = level == k
            out[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return out


def earlier_matches(
    words: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of each sequence that an owner with a smaller number has too.

    Streams every sequence backwards through an index of all of them and returns (sequence,
    from, to) of maximal matches of ``length`` words or more; together they cover exactly the
    runs of ``length`` words that a smaller owner has.
    """
    index = FmIndex(words, sizes, owners, int(sizes.max()) + 1)
    text = index.symbols
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    active = np.flatnonzero((sizes >= length) & (owners > owners.min()))
    begin, owner = starts[active], owners[active]
    end = begin + sizes[active]
    at, low, high = end.copy(), np.zeros(len(active), np.int64), np.full(len(active), len(text))
    # While ``later`` is set, a search is a probe of the words from ``until`` up to ``end``.
    later, until = np.zeros(len(active), np.int64), np.zeros(len(active), np.int64)
    found = []
    while len(active):
        next_low, next_high = index.extend(text[at - 1], low, high)
        goes_on = next_high > next_low
        goes_on[goes_on] = index.least_owner(next_low[goes_on], next_high[goes_on]) < owner[goes_on]
        at, low, high = at - goes_on, next_low, next_high
        present = (later > 0) & goes_on & (at == until)
        stopped = ~goes_on | (at == begin)
        long = stopped & (end - at >= length)
        if long.any():
            found.append((active[long], (at - begin)[long], (end - begin)[long]))
        restart = stopped | present
        # No run of words that ends here or later holds the word that stopped the match. If even
        # the few words from there on are missing, all runs with them are out at once.
        stop = at - 1
        probe = stopped & ~long & (later == 0) & (end - 1 > stop + PROBE_WORDS) & (at > begin)
        following = np.where(long, at + length - 1, np.where(present, later, np.where(probe, stop + PROBE_WORDS, end - 1)))
        done = stopped & ~probe & ((following - begin < length) | (at == begin) & ~present)
        later, until = np.where(probe, end - 1, np.where(restart, 0, later)), np.where(probe, stop, until)
        end = np.where(restart, following, end)
        at, low, high = np.where(restart, end, at), np.where(restart, 0, low), np.where(restart, len(text), high)
        if done.any():
            active, begin, owner, end, at, low, high, later, until = (
                x[~done] for x in (active, begin, owner, end, at, low, high, later, until)
            )
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (active, active, active)
