"""Vectorised Re-Pair grammar compression (Larsson and Moffat, 2000) for a batch of texts.

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair occurs twice. A pair
that overlaps no more frequent pair keeps all its occurrences until it is replaced, since new pairs are never more
frequent than those they derive from. All such pairs, across all texts, can therefore be replaced in one round.
"""

from typing import NamedTuple

import numpy as np

from clutchwork.llm.ragged import factorize, concat_ranges, segment_sum

# A pair is packed into one integer: the left symbol in the high bits, the right symbol in the low bits.
_SYMBOL_BITS = 32
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
# Any odd multiplier permutes the tie order. Breaking ties in text order would take a round per word of a repeated passage.
_TIE_BREAK_MULTIPLIER = 0x9E3779B1


class Grammar(NamedTuple):
    """A binary grammar. Symbols below `terminals` are words; `terminals + i` expands to `left[i]` then `right[i]`.

    `lengths` holds each symbol's length in words, and `roots` the root symbol of each non-empty text, in order. The
    first `repeated` rules come from Re-Pair; the rest combine each text's remaining symbols into a balanced tree.
    """

    terminals: int
    repeated: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    roots: np.ndarray

    def derivation(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rule index and start position of each occurrence of a rule of at least `min_length` words."""
        symbols = self.roots
        positions = np.cumsum(self.lengths[self.roots]) - self.lengths[self.roots]
        occurrences = [(symbols[:0], positions[:0])]
        while (is_expandable := self.lengths[symbols] >= max(min_length, 2)).any():
            rules = symbols[is_expandable] - self.terminals
            positions = positions[is_expandable]
            occurrences.append((rules, positions))
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            positions = np.concatenate(
                [positions, positions + self.lengths[self.left[rules]]]
            )
        rules, positions = map(np.concatenate, zip(*occurrences))
        return rules, positions


def build_re_pair_grammar(words: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build the grammar for texts encoded as zero-based word ids. No rule crosses a text boundary."""
    sequence = _LinkedSymbolSequence(words)
    pair_positions = np.delete(np.arange(len(words) + 1), offsets)
    while len(pair_positions):
        pair_positions = _replace_top_ranked_pairs(sequence, pair_positions)
    num_re_pair_rules = sequence.rules

    counts = segment_sum(sequence.symbols >= 0, offsets)
    positions = np.flatnonzero(sequence.symbols >= 0)
    while (counts > 1).any():
        is_right = concat_ranges(0, counts) % 2 == 1
        sequence.replace(
            positions[is_right],
            sequence.add_rules(sequence.pairs_at(positions[is_right])),
        )
        counts = (counts + 1) // 2
        positions = positions[~is_right]
    pairs = sequence.pairs[: sequence.rules]
    lengths = sequence.lengths[: sequence.terminals + sequence.rules]
    return Grammar(
        sequence.terminals,
        num_re_pair_rules,
        pairs >> _SYMBOL_BITS,
        pairs & _SYMBOL_MASK,
        lengths,
        sequence.symbols[positions],
    )


class _LinkedSymbolSequence:
    """A doubly linked list of symbols, indexed by first word position. A pair's position is that of its right symbol."""

    def __init__(self, words: np.ndarray):
        self.symbols = words.astype(np.int64)
        self.terminals = int(words.max(initial=-1)) + 1
        self.rules = 0
        self.before = np.arange(-1, len(words))
        self.after = np.arange(1, len(words) + 1)
        self.pairs, self.lengths = np.empty(len(words), np.int64), np.ones(
            self.terminals + len(words), np.int64
        )

    def pairs_at(self, pair_positions: np.ndarray) -> np.ndarray:
        return (
            self.symbols[self.before[pair_positions]] << _SYMBOL_BITS
            | self.symbols[pair_positions]
        )

    def add_rules(self, pairs: np.ndarray) -> np.ndarray:
        rules = self.rules + np.arange(len(pairs))
        self.rules += len(pairs)
        self.pairs[rules] = pairs
        self.lengths[self.terminals + rules] = (
            self.lengths[pairs >> _SYMBOL_BITS] + self.lengths[pairs & _SYMBOL_MASK]
        )
        return self.terminals + rules

    def replace(self, pair_positions: np.ndarray, symbols: np.ndarray) -> None:
        left_positions = self.before[pair_positions]
        next_positions = self.after[pair_positions]
        self.symbols[left_positions], self.symbols[pair_positions] = symbols, -1
        self.after[left_positions], self.before[next_positions] = (
            next_positions,
            left_positions,
        )


def _replace_top_ranked_pairs(
    sequence: _LinkedSymbolSequence, pair_positions: np.ndarray
) -> np.ndarray:
    """Replace the repeated pairs that outrank all pairs they overlap. Return the remaining candidate positions."""
    pair_ids, unique_pairs = factorize(sequence.pairs_at(pair_positions))
    overlaps_next = sequence.after[pair_positions[:-1]] == pair_positions[1:]
    # In a run of identical symbols, only every other pair can be replaced.
    continues_run = np.append(False, overlaps_next & (pair_ids[:-1] == pair_ids[1:]))
    indices = np.arange(len(pair_positions))
    is_replaceable = (
        indices - np.maximum.accumulate(np.where(continues_run, 0, indices))
    ) & 1 == 0

    counts = np.bincount(pair_ids[is_replaceable])
    rank = (
        counts << _SYMBOL_BITS
        | np.arange(len(counts)) * _TIE_BREAK_MULTIPLIER & _SYMBOL_MASK
    )[pair_ids]
    is_selected = counts > 1
    is_selected[pair_ids[:-1][overlaps_next & (rank[:-1] < rank[1:])]] = False
    is_selected[pair_ids[1:][overlaps_next & (rank[1:] < rank[:-1])]] = False

    is_replaced = is_replaceable & is_selected[pair_ids]
    new_symbols = sequence.add_rules(unique_pairs.to_numpy()[is_selected])
    sequence.replace(
        pair_positions[is_replaced],
        new_symbols[np.cumsum(is_selected)[pair_ids[is_replaced]] - 1],
    )
    return pair_positions[~is_replaced & (counts[pair_ids] > 1)]
