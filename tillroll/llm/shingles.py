"""Shingle sets, MinHash signatures and exact Jaccard similarity for texts.

Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is a word n-gram, stored as a
64-bit hash. A text with fewer than n words is a single shingle; a text without words has none.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import mix64, run_start_mask
from tillroll.llm.text import WHITE_SPACE, Words, build_translation_table

_NORMALISATION_TABLE = build_translation_table(WHITE_SPACE)

# Maximum cells per block when multiplying the set-by-shingle incidence matrix.
_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each non-null text."""
    words = Words.split(texts, _NORMALISATION_TABLE)
    ngram_starts, _, hashes = words.ngrams(shingle_words)
    offsets = np.searchsorted(ngram_starts, words.offsets).tolist()
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def minhash_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return a row of ``n_hashes`` MinHash values per non-empty set, using fixed permutations."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = np.cumsum(sizes) - sizes
    values = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.empty((n_hashes, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, min_hashes in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=min_hashes
        )
    return signatures.T


def similar_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return whether each pair of sets meets the Jaccard threshold, using integer arithmetic."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    # A shingle that appears in only one set cannot contribute to an intersection.
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    width = _MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, width):
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), min(width, n_columns - start)), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    return (
        threshold.denominator * intersection_sizes >= threshold.numerator * union_sizes
    )
