"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000), with vectorized phrase queries.

The Burrows-Wheeler transform is stored in a wavelet tree, and the suffix array is sampled at regular text positions.
Neither the text nor the full suffix array is stored.
"""

import numpy as np

from clutchwork.llm.ragged import lengths_to_offsets
from clutchwork.llm.suffix_array import build_suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree with the nodes of each level in one bit vector, left children first (Claude et al., 2015).

    It splits on the least significant bit first, which leaves the symbols sorted below the last level. A traversal
    therefore ends at a symbol's rank plus the count of all smaller symbols, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[RankBitVector, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << bit) != 0
            self._levels.append(
                (RankBitVector(is_right), len(is_right) - np.count_nonzero(is_right))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries that are smaller than each symbol, or equal to it and before its position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for bit, (bits, n_zeros) in enumerate(self._levels):
            is_right = (
                bits.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(is_right, n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """Counts and locates phrases in a `text` of positive integers. A row is an index into the suffix array."""

    def __init__(self, text: np.ndarray, sample_every: int):
        text = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the number of rows that begin with each phrase, using backward search.

        Phrase `i` is the `lengths[i]` symbols before `ends[i]`. No symbol may exceed the largest symbol in the text.
        """
        bounds = np.tile([[0], [self._rows]], len(ends))
        active_phrases = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            new_bounds = self._preceding.sorted_rank(
                bounds[:, active_phrases], symbols[ends[active_phrases] - step]
            )
            bounds[:, active_phrases] = new_bounds
            active_phrases = active_phrases[
                (new_bounds[0] < new_bounds[1]) & (lengths[active_phrases] > step)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
