"""Exact all-pairs Jaccard comparison of a bounded number of texts, without materializing a row per pair."""

import numpy as np
import pyarrow as pa

from clutchwork.llm.ragged import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    run_start_mask,
)
from clutchwork.llm.words import hash_shingles, hash_words

TILE_RESULT_SCHEMA = "node long, links long, root long"

_CELLS_PER_BATCH = 1 << 22
_FLOAT_TOLERANCE = 1e-9


def compare_tile(tile: pa.Table, threshold: float, shingle_size: int) -> pa.Table:
    """Return each matched `node` with the total `copies` of its matches and the smallest node in its component.

    Rows are compared with rows on the opposite `side`; rows on side 0 are compared with each other. A pair that shares
    any of its `earlier_buckets` is handled in that bucket and skipped here, so every edge is counted exactly once.
    """
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    node, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)

    earlier_buckets = tile["earlier_buckets"]
    shared_bucket_counts, _ = compute_intersection_sizes(
        mix64(earlier_buckets.flatten().to_numpy()),
        lengths_to_offsets(earlier_buckets.value_lengths().to_numpy()),
        left,
        right,
    )
    pair_mask = (shared_bucket_counts == 0) & (
        (side[left, None] != 0) | (left[:, None] < right)
    )
    if pair_mask.any():
        intersection_sizes, set_sizes = compute_intersection_sizes(
            *hash_shingles(hash_words(tile["text"]), shingle_size), left, right
        )
        pair_mask &= (
            intersection_sizes
            >= threshold
            * (set_sizes[left, None] + set_sizes[right] - intersection_sizes)
            - _FLOAT_TOLERANCE
        )
    src, dst = (
        rows[indices] for rows, indices in zip((left, right), np.nonzero(pair_mask))
    )

    link_counts = np.bincount(src, copies[dst], len(node)) + np.bincount(
        dst, copies[src], len(node)
    )
    roots = _find_component_roots(src, dst, len(node))
    has_links = link_counts > 0
    return pa.table(
        {
            "node": node[has_links],
            "links": link_counts[has_links].astype(np.int64),
            "root": node[roots[has_links]],
        }
    )


def compute_intersection_sizes(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the distinct hashes shared by each pair of `left` and `right` lists, and the distinct hashes in each list.

    The low bits of each hash are replaced with its list index. Only hashes that occur in at least two lists are
    included in the matrix product.
    """
    num_lists = len(offsets) - 1
    list_id_bits = num_lists.bit_length()
    keys = np.sort(
        hashes.view(np.uint64) >> list_id_bits << list_id_bits
        | offsets_to_segment_ids(offsets).view(np.uint64)
    )
    keys = keys[run_start_mask(keys)]
    list_ids = (keys & (1 << list_id_bits) - 1).view(np.int64)
    set_sizes = np.bincount(list_ids, minlength=num_lists)

    lists_per_hash = np.diff(run_offsets(keys >> list_id_bits))
    list_ids = list_ids[np.repeat(lists_per_hash > 1, lists_per_hash)]
    hash_offsets = lengths_to_offsets(lists_per_hash[lists_per_hash > 1])
    intersection_sizes = np.zeros((len(left), len(right)))
    batch_size = _CELLS_PER_BATCH // num_lists
    for start in range(0, len(hash_offsets) - 1, batch_size):
        batch_offsets = hash_offsets[start : start + batch_size + 1]
        incidence_matrix = np.zeros((num_lists, len(batch_offsets) - 1), np.float32)
        incidence_matrix[
            list_ids[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_segment_ids(batch_offsets),
        ] = 1
        intersection_sizes += incidence_matrix[left] @ incidence_matrix[right].T
    return intersection_sizes, set_sizes


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
