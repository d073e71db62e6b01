"""Suffix arrays of token streams."""

import numpy as np

from clutchwork.llm.ragged import run_offsets


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, with a prefix sorting before its extensions.

    Uses prefix doubling: each round sorts the suffixes that are still tied by twice as many tokens as the previous one.
    """
    size = len(tokens)
    suffixes = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied_indices = np.arange(size)
    sort_keys = tokens
    prefix_length = 1
    while len(tied_indices):
        order = np.argsort(sort_keys)
        suffixes[tied_indices] = starts = suffixes[tied_indices][order]
        group_offsets = run_offsets(sort_keys[order])
        group_sizes = np.diff(group_offsets)
        rank[starts] = np.repeat(tied_indices[group_offsets[:-1]] + 1, group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_indices = tied_indices[is_tied]
        starts = starts[is_tied]
        sort_keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffixes


def find_shared_prefix_runs(
    tokens: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of runs of sorted `suffixes` sharing their first `length` tokens. No suffix may be shorter."""
    matching_indices = np.arange(1, len(suffixes))
    for i in range(length):
        matching_indices = matching_indices[
            tokens[suffixes[matching_indices] + i]
            == tokens[suffixes[matching_indices - 1] + i]
        ]
    return np.delete(np.arange(len(suffixes) + 1), matching_indices)
