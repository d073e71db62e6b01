"""Exact nearest-codeword search in the Walsh-Hadamard domain, using only integer arithmetic.

The transform of width n scales every squared distance by n and, for smooth vectors, concentrates most of it in the
low-sequency coefficients. Distances are accumulated in sequency order, and a codeword is pruned as soon as its partial
distance can no longer beat the current best.
"""

from typing import NamedTuple

import numpy as np


class NearestNeighborResult(NamedTuple):
    """Each vector's nearest codeword index and squared distance, and the total number of squared differences summed."""

    entries: np.ndarray
    distances: np.ndarray
    terms_summed: int


def walsh_hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Transform each row, zero-padded to a power of two. Row `s` of the result holds the sequency-`s` coefficients."""
    n_vectors, dim = vectors.shape
    spectra = np.zeros((1 << max(dim - 1, 0).bit_length(), 1, n_vectors), vectors.dtype)
    spectra[:dim, 0] = vectors.T
    while len(spectra) > 1:
        # A Walsh function with s sign changes on each half gives those with 2s and 2s + 1 over the full length.
        left, right = spectra[0::2], spectra[1::2]
        right[:, 1::2] *= -1
        spectra = np.stack([left + right, left - right], axis=2).reshape(
            len(left), 2 * left.shape[1], n_vectors
        )
    return spectra[0]


def find_nearest_codewords(
    vectors: np.ndarray, codebook: np.ndarray
) -> NearestNeighborResult:
    """Find the row of `codebook` nearest to each row of `vectors`, breaking ties by lowest index.

    Falls back to Python's arbitrary-precision integers when int64 could overflow.
    """
    max_abs = max(
        max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
        for rows in (vectors, codebook)
    )
    dtype = np.int64 if (4 * max_abs * vectors.shape[1]) ** 2 < 1 << 63 else object
    spectra = walsh_hadamard_transform(vectors.astype(dtype))
    codebook_spectra = walsh_hadamard_transform(codebook.astype(dtype))

    # The codeword with the closest sum (DC coefficient) is a good initial guess and gives the first upper bound.
    guess = np.abs(spectra[0, :, None] - codebook_spectra[0]).argmin(axis=1)
    best_idx = guess.copy()
    best_dist = ((spectra - codebook_spectra[:, guess]) ** 2).sum(axis=0)
    n_terms = spectra.size
    for codeword_idx, coefficients in enumerate(codebook_spectra.T):
        rows = np.flatnonzero(guess != codeword_idx)
        partial_dist = np.zeros(len(rows), dtype)
        limit = best_dist[rows] + (codeword_idx < best_idx[rows])
        for spectrum, coefficient in zip(spectra, coefficients):
            partial_dist += (spectrum[rows] - coefficient) ** 2
            n_terms += len(rows)
            active = np.flatnonzero(partial_dist < limit)
            rows, partial_dist, limit = (
                rows[active],
                partial_dist[active],
                limit[active],
            )
            if not len(rows):
                break
        best_idx[rows], best_dist[rows] = codeword_idx, partial_dist
    return NearestNeighborResult(best_idx, best_dist // len(spectra), n_terms)
