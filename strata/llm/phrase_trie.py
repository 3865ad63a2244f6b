"""A double-array trie over sequences of word numbers, walked by numpy at all text positions at once."""

from __future__ import annotations

import numpy as np

from strata.llm.batches import run_edges

#: A word number is several symbols of this many bits, so no node has more than 1,024 children.
BITS = 10
SYMBOLS = 1 << BITS


class PhraseTrie:
    """Finds phrases of ``length`` words.

    The child of state s by symbol c is state ``base[s] + c``, if ``check`` of
    that place is s. The base of a last state is the number of its phrase.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases``: distinct rows of positive word numbers; row i is phrase i."""
        self.length = phrases.shape[1]
        largest = int(phrases.max(initial=1))
        self.shifts = list(range(0, largest.bit_length(), BITS))[::-1]
        self.rng = np.random.default_rng(1)
        self.base = np.zeros(max(2 * len(phrases), 1) + SYMBOLS, np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        self.check[0] = 0
        state = np.zeros(len(phrases), np.int64)
        for word in range(self.length):
            for shift in self.shifts:
                symbol = (phrases[:, word] >> shift) & (SYMBOLS - 1)
                edges, which = np.unique(state * SYMBOLS + symbol, return_inverse=True)
                state = self._place(edges // SYMBOLS, edges % SYMBOLS)[which]
        self.base[state] = np.arange(len(phrases))
        del self.rng

    def _grow(self, needed: int) -> None:
        """Keep at least as many free places as there are new children, and room for every symbol at the end."""
        more = max(needed, SYMBOLS, len(self.base) // 4)
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Find a base for each parent (equal ones are neighbours) and return the states of the children."""
        while (self.check < 0).sum() < 2 * len(parents) + SYMBOLS:
            self._grow(2 * len(parents))
        runs = run_edges(parents)
        sizes = np.diff(runs)
        out = np.empty(len(parents), np.int64)
        for g in np.flatnonzero(sizes > 4)[np.argsort(-sizes[sizes > 4], kind="stable")]:
            own = slice(runs[g], runs[g + 1])
            out[own] = self._free_base(symbols[own]) + symbols[own]
            self.check[out[own]] = parents[own]
        left = np.flatnonzero(sizes <= 4)
        while len(left):
            # All small families try a place at random; those without a clash stay.
            widths = sizes[left]
            firsts = np.cumsum(widths) - widths
            edge = np.repeat(runs[left] - firsts, widths) + np.arange(widths.sum())
            tried = np.repeat(self.rng.integers(0, len(self.base) - SYMBOLS, len(left)), widths) + symbols[edge]
            alone = np.zeros(len(edge), bool)
            alone[np.unique(tried, return_index=True)[1]] = True
            fits = np.logical_and.reduceat(alone & (self.check[tried] < 0), firsts)
            stay = np.repeat(fits, widths)
            out[edge[stay]] = tried[stay]
            self.check[tried[stay]] = parents[edge[stay]]
            left = left[~fits]
        self.base[parents] = out - symbols
        return out

    def _free_base(self, symbols: np.ndarray) -> int:
        """A base from which the places of all ``symbols`` are free."""
        for _ in range(16):
            bases = self.rng.integers(0, len(self.base) - SYMBOLS, 8192)
            for symbol in symbols:
                bases = bases[self.check[bases + symbol] < 0]
                if not len(bases):
                    break
            else:
                return int(bases[0])
        end = len(self.base)
        self._grow(SYMBOLS)
        return end

    def find(self, words: np.ndarray) -> np.ndarray:
        """For each position in ``words`` the number of the phrase that starts there, or -1; 0 is no word."""
        found = np.full(len(words), -1, np.int64)
        at = np.flatnonzero(words[:max(len(words) - self.length + 1, 0)])
        state = np.zeros(len(at), np.int64)
        for word in range(self.length):
            for shift in self.shifts:
                child = self.base[state] + ((words[at + word] >> shift) & (SYMBOLS - 1))
                alive = self.check[child] == state
                at, state = at[alive], child[alive].astype(np.int64)
        found[at] = self.base[state]
        return found
