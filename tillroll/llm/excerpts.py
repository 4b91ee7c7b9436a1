"""Array kernels for :mod:`.repeats`: anchor selection, excerpt batching and repeat detection.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, the n-gram
with the smallest hash, so equal windows have equal anchors at the same offset. Adjacent windows
usually share an anchor, and the span they cover is that anchor's *excerpt*.

In an excerpt batch, ``doc`` and ``tie`` are the document sort keys, ``start`` and ``end`` locate
``bytes`` in the document, and ``anchor`` is the anchor's offset in the excerpt. Excerpts that can
share a window have the same ``key``. Null ``bytes`` mark a span as a confirmed repeat.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import (
    merge_spans,
    mix64,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from tillroll.llm.batches import numbers
from tillroll.llm.suffix_sort import sort_suffixes
from tillroll.llm.text import GOLDEN_RATIO_64, sliding_uint64, to_utf8_buffer

EXCERPTS_SCHEMA = (
    "doc bigint, tie bigint, start int, end int, key bigint, anchor int, bytes binary"
)

# Batch sizes for anchor selection (in windows) and suffix sorting (in excerpts).
_WINDOW_BATCH_SIZE = 1 << 16
_EXCERPT_BATCH_SIZE = 1 << 12


class Anchors(NamedTuple):
    """Anchors in a buffer of concatenated texts. Positions are relative to the buffer start."""

    texts: np.ndarray
    keys: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def anchor_length(window: int) -> int:
    """Return an anchor length that makes chance matches rare but lets many windows share one."""
    return max(8, window // 24 * 8)


def find_anchors(data: bytes, offsets: np.ndarray, window: int) -> Iterator[Anchors]:
    """Yield the anchors of all windows in the concatenated texts, in batches of bounded size."""
    ngram_size = anchor_length(window)
    for base in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[base : base + _WINDOW_BATCH_SIZE + window - 1]
        hashes = _hash_ngrams(chunk, ngram_size)
        minimizers = _sliding_argmin(hashes, window - ngram_size + 1)
        # Exclude windows that cross a text boundary.
        bounds = (
            offsets[slice(*np.searchsorted(offsets, [base + 1, base + len(chunk)]))]
            - base
        )
        crossing = concat_ranges(bounds - window + 1, np.full(len(bounds), window - 1))
        minimizers[crossing[(crossing >= 0) & (crossing < len(minimizers))]] = -1
        runs = run_offsets(minimizers)
        valid = minimizers[runs[:-1]] >= 0
        firsts = runs[:-1][valid]
        lasts = runs[1:][valid] - 1
        positions = minimizers[runs[:-1]][valid]
        text_indices = np.searchsorted(offsets, base + firsts, "right") - 1
        keys = hashes[positions].view(np.int64)
        yield Anchors(
            text_indices, keys, base + positions, base + firsts, base + lasts + window
        )


def build_excerpt_batch(doc, tie, start, end, key, anchor, contents) -> pa.RecordBatch:
    """Build a record batch matching ``EXCERPTS_SCHEMA``."""
    columns = {
        "doc": doc,
        "tie": tie,
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
        "key": key.astype(np.int64),
        "anchor": anchor.astype(np.int32),
        "bytes": pa.array(contents, pa.binary()),
    }
    return pa.record_batch(columns)


def settle_copies(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate identical excerpts, keeping the earliest and marking later ones as repeats."""
    content_ids = excerpts.column("bytes").dictionary_encode().indices.to_numpy()
    doc, tie, start, end = numbers(excerpts, "doc", "tie", "start", "end")
    order = np.lexsort((start, tie, doc, content_ids))
    is_first = run_start_mask(content_ids[order])
    # Excerpts from duplicate rows share a position, so they do not count as later occurrences.
    later = order[run_start_mask(doc[order], tie[order], start[order]) & ~is_first]
    repeats = _build_repeats_batch(doc[later], tie[later], start[later], end[later])
    return pa.concat_batches(
        [excerpts.take(order[is_first]), repeats.cast(excerpts.schema)]
    )


def repeated_spans(
    excerpts: pa.RecordBatch, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Find the repeated spans in excerpts grouped by key. Each group must be complete."""
    splits = run_offsets(offsets[:-1] // _EXCERPT_BATCH_SIZE)
    spans = []
    for first, last in pairwise(splits):
        chunk = excerpts[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1]
        spans.append(_find_repeated_windows(chunk, bounds - bounds[0], window))
    return _build_repeats_batch(*map(np.concatenate, zip(*spans)))


def _find_repeated_windows(
    excerpts: pa.RecordBatch, offsets: np.ndarray, window: int
) -> tuple:
    """Return the document and span of each run of windows that also occur earlier.

    Sorts the suffixes at the anchors, in both the forward and the reversed text. Two windows that
    start ``shift`` bytes before their anchors are equal if they match for ``window - shift`` bytes
    forwards and ``shift`` backwards, i.e. if they share an LCP interval in both suffix arrays.
    """
    doc, tie, start, end, anchor = numbers(
        excerpts, "doc", "tie", "start", "end", "anchor"
    )
    data, bounds = to_utf8_buffer(excerpts.column("bytes"))
    num_shifts = window - anchor_length(window) + 1
    suffix_len = end - start - anchor
    # Add one to each byte to reserve zero as the end-of-excerpt sentinel.
    symbols = np.pad(np.frombuffer(data, np.uint8).astype(np.uint16) + 1, window)
    pos = bounds[:-1] + anchor + window
    forwards = sliding_window_view(symbols, window)[pos] * (
        np.arange(window) < suffix_len[:, None]
    )
    backwards = sliding_window_view(symbols[::-1], num_shifts)[len(symbols) - pos]
    backwards *= np.arange(num_shifts) < anchor[:, None]
    right_order, right_lcp = sort_suffixes(forwards, offsets)
    left_order, left_lcp = sort_suffixes(backwards, offsets)

    position_ranks = _dense_ranks(doc, tie, start + anchor)
    bits = len(position_ranks).bit_length()
    right = np.empty_like(position_ranks)
    left = np.empty_like(position_ranks)
    is_repeat = np.zeros((len(position_ranks), num_shifts + 2), bool)
    for shift in range(max(0, window - suffix_len.max()), anchor.max() + 1):
        right[right_order] = np.cumsum(right_lcp < window - shift)
        left[left_order] = np.cumsum(left_lcp < shift)
        eligible = np.flatnonzero((anchor >= shift) & (suffix_len >= window - shift))
        sort_keys = (right[eligible] << bits | left[eligible]) << bits | position_ranks[
            eligible
        ]
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        earliest = np.maximum.accumulate(
            np.where(run_start_mask(sort_keys >> bits), sort_keys, 0)
        )
        is_repeat[eligible[order[sort_keys > earliest]], num_shifts - shift] = True

    rows, edges = np.nonzero(is_repeat[:, 1:] != is_repeat[:, :-1])
    rows, origin = rows[::2], (start + anchor)[rows[::2]] - num_shifts + 1
    return doc[rows], tie[rows], origin + edges[::2], origin + edges[1::2] - 1 + window


def _build_repeats_batch(doc, tie, start, end) -> pa.RecordBatch:
    """Build rows with null ``bytes``, merging overlapping or adjacent spans per document."""
    doc_ranks = _dense_ranks(doc, tie)
    row_by_rank = np.empty(doc_ranks.max(initial=0) + 1, np.int64)
    row_by_rank[doc_ranks] = np.arange(len(doc_ranks))
    starts, ends = merge_spans(doc_ranks << 32 | start, doc_ranks << 32 | end)
    rows = row_by_rank[starts >> 32]
    zeros = np.zeros(len(starts), np.int64)
    start = starts & 0xFFFFFFFF
    end = ends & 0xFFFFFFFF
    return build_excerpt_batch(
        doc[rows], tie[rows], start, end, zeros, zeros, [None] * len(rows)
    )


def _dense_ranks(*keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*[key[order] for key in keys]))
    return ranks


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    blocks = mix64(sliding_uint64(data))
    count = len(data) - ngram_size + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += blocks[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing only high bits."""
    minima = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFF).view(np.int64)
