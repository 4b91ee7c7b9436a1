"""Detect and remove benchmark contamination in training documents.

Texts are normalised to words: A-Z is lower-cased, and non-alphanumeric ASCII characters are
delimiters. The hashes of the benchmark's word windows (n-grams) are broadcast, so documents are
scanned without a shuffle. Hash matches are verified against the words to rule out collisions.
"""

import math
from collections import defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, floor, octet_length, struct

from tillroll.llm.arrays import merge_spans
from tillroll.llm.batches import with_text_columns
from tillroll.llm.spans import SPANS_TYPE, remove_spans
from tillroll.llm.tables import materialise
from tillroll.llm.text import NOT_ALPHANUMERIC, Words, build_translation_table
from tillroll.operators.ordering import running_totals

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The resulting index is about six times as large.
BROADCAST_BYTES = 16 << 20

_NORMALISATION_TABLE = build_translation_table(NOT_ALPHANUMERIC)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, hit_items array<string>"
)


class _WindowIndex(NamedTuple):
    """Index of benchmark windows, sorted by hash. ``sieve`` is a prefilter on the low hash bits."""

    sieve: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    data: bytes
    item_ids: list[str | None]
    sizes: list[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``hit_items`` to every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of
    an item, or the entire item if it is shorter. Every word inside a matching window is a hit.
    ``hit_spans`` holds the byte ranges of consecutive hits, and ``hit_items`` holds the distinct
    matching item ids as sorted strings.

    Null and empty texts in either input have no words. Items with a null id produce hits but are
    omitted from ``hit_items``. Rows are evaluated independently, regardless of length or
    duplication. A benchmark larger than ``broadcast_bytes`` is split into chunks of that size, and
    the documents are scanned once per chunk.
    """
    sc = docs.sparkSession.sparkContext
    annotated = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "hit_items": array().cast("array<string>"),
        }
    )
    for i, chunk in enumerate(_split_benchmark(benchmark, broadcast_bytes)):
        broadcast_index = sc.broadcast(
            tuple(_build_window_index(chunk.toArrow(), window))
        )
        annotated = with_text_columns(
            materialise(annotated) if i else annotated,
            _CONTAMINATION_SCHEMA,
            partial(_scan_for_hits, broadcast_index),
            also=["hit_spans", "hit_items"],
        )
    return annotated


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove the ``documents`` flagged by :func:`find_contamination`, or only the matched ``spans``."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    if remove == "documents":
        return annotated.filter(col("n_hit") == 0).select("row.*")
    return remove_spans(annotated, "hit_spans")


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks of at most ``chunk_bytes``, plus one item."""
    items = benchmark.filter(col("text") != "").select(
        col("item_id").cast("string"), "text"
    )
    with_sizes = items.withColumn(
        "bytes", octet_length(concat_ws(" ", "item_id", "text"))
    )
    total_bytes = with_sizes.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= chunk_bytes:
        return [items]
    with_offsets = running_totals(with_sizes.distinct(), items.columns, ["bytes"])
    chunk_id = floor(col("bytes_before") / chunk_bytes)
    num_chunks = math.ceil(with_offsets.first().bytes_total / chunk_bytes)
    return [
        with_offsets.filter(chunk_id == i).select(*items.columns)
        for i in range(num_chunks)
    ]


def _build_window_index(items: pa.Table, window: int) -> _WindowIndex:
    words = Words.split(items["text"].combine_chunks(), _NORMALISATION_TABLE)
    start_words, sizes, hashes = words.ngrams(window)
    order = np.argsort(hashes)
    start_words = start_words[order]
    sizes = sizes[order]
    hashes = hashes[order]
    prefilter = np.zeros(max(1 << 20, 8 << len(hashes).bit_length()), bool)
    prefilter[hashes.view(np.int64) & (len(prefilter) - 1)] = True
    return _WindowIndex(
        sieve=prefilter,
        hashes=hashes,
        starts=words.starts[start_words].astype(np.uint32),
        ends=words.ends[start_words + sizes - 1].astype(np.uint32),
        items=words.texts[start_words].astype(np.uint32),
        data=words.data,
        item_ids=items["item_id"].to_pylist(),
        sizes=np.unique(sizes).tolist(),
    )


def _scan_for_hits(
    broadcast: Broadcast, texts: pa.Array, spans: pa.Array, items: pa.Array
) -> tuple:
    """Merge the hits from one broadcast index with the spans and items from previous scans."""
    words = Words.split(texts, _NORMALISATION_TABLE)
    spans, items = spans.to_pylist(), [set(ids) for ids in items.to_pylist()]
    ranges_by_text = defaultdict(list)
    for text_idx, previous_spans in enumerate(spans):
        for span in previous_spans:
            bounds = words.text_offsets[text_idx] + (span["start"], span["end"])
            ranges_by_text[text_idx].append(np.searchsorted(words.starts, bounds))
    for start_word, size, item_ids in _find_window_matches(
        _WindowIndex(*broadcast.value), words
    ):
        ranges_by_text[words.texts[start_word]].append((start_word, start_word + size))
        items[words.texts[start_word]] |= item_ids

    hit_counts = np.zeros(len(texts), np.int64)
    for text_idx, word_ranges in ranges_by_text.items():
        start_words, end_words = merge_spans(*np.array(word_ranges).T)
        hit_counts[text_idx] = (end_words - start_words).sum()
        text_offset = words.text_offsets[text_idx]
        spans[text_idx] = list(
            zip(
                words.starts[start_words] - text_offset,
                words.ends[end_words - 1] - text_offset,
            )
        )
    return words.counts, hit_counts, spans, [sorted(ids - {None}) for ids in items]


def _find_window_matches(index: _WindowIndex, words: Words):
    """Yield the first word index, size and item ids of each verified window match."""
    for size in index.sizes:
        hashes = words.run_hashes(size)
        start_words = np.flatnonzero(
            index.sieve[hashes.view(np.int64) & (len(index.sieve) - 1)]
        )
        lower_bounds = np.searchsorted(index.hashes, hashes[start_words], "left")
        upper_bounds = np.searchsorted(index.hashes, hashes[start_words], "right")
        is_candidate = (lower_bounds < upper_bounds) & (
            start_words + size <= words.offsets[words.texts[start_words] + 1]
        )
        match_cache = {}
        for start_word, low, high in np.column_stack(
            [start_words, lower_bounds, upper_bounds]
        )[is_candidate].tolist():
            phrase = words.phrase(start_word, size)
            if (key := tuple(phrase)) not in match_cache:
                match_cache[key] = {
                    index.item_ids[index.items[entry]]
                    for entry in range(low, high)
                    if index.data[index.starts[entry] : index.ends[entry]].split()
                    == phrase
                }
            if match_cache[key]:
                yield start_word, size, match_cache[key]
