"""Exact substring deduplication across a corpus, using a sparse suffix array.

Sorting all suffixes would shuffle many times the corpus size. It is enough to sort those at the
anchors of :mod:`.excerpts`, about one in 35, and only if the anchor's n-gram occurs more than once:

1. A scan finds the anchors, and a shuffle of their hashes identifies the recurring ones.
2. A second scan extracts the excerpts around those. Groups that are too large for one task are
   split on progressively longer substrings of their windows.
3. Each group's suffixes are sorted by :mod:`.suffix_sort`, and repeats are derived from the arrays.

Hashes only select candidates for comparison. Every repeat is verified on the bytes; none is missed.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.arrays import run_start_mask
from tillroll.llm.batches import (
    Batches,
    split_batches,
    coalesce_batches,
    map_groups,
    numbers,
)
from tillroll.llm.excerpts import (
    EXCERPTS_SCHEMA,
    build_excerpt_batch,
    find_anchors,
    anchor_length,
    repeated_spans,
    settle_copies,
)
from tillroll.llm.spans import SPANS_TYPE, remove_spans
from tillroll.llm.tables import materialise, materialise_with_cleanup
from tillroll.llm.text import to_utf8_buffer
from tillroll.operators.joins import lookup_join

MIN_BYTES = 100
GROUP_SIZE = 4096

# Maximum windows per excerpt in each round of splitting an oversized group.
_SPLIT_WIDTHS = (12, 1)

# Buffer size for map-side combining before the shuffle.
_COMBINED_BYTES = 16 << 20


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Add a ``repeats`` column with the maximal :mod:`.spans` of text that occurred earlier.

    A byte is in a span if a ``min_bytes`` substring covering it also starts in a document with a
    smaller id, or earlier in the same document. Occurrences may overlap, but not cross documents.

    A null or short text has no repeats. Null ids sort last. Identical rows count as one document
    and get the same spans; different texts sharing an id are ordered by hash. Groups of more than
    ``group_size`` excerpts are split, which never affects the result. ``docs`` is scanned three
    times and should be a stored table, whose row order is deterministic across task retries.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must have at least 8 bytes")
    doc_keys = [
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("doc"),
        xxhash64("doc_id", "text").alias("tie"),
    ]
    texts = docs.filter(octet_length("text") >= min_bytes).select(*doc_keys, "text")
    spans = materialise_with_cleanup(
        _find_spans_by_document, texts, min_bytes, group_size
    )

    passthrough_cols = [name for name in docs.columns if name.lower() != "repeats"]
    joined = docs.select(*doc_keys, struct("*").alias("row")).join(
        spans, ["doc", "tie"], "left"
    )
    return joined.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        coalesce("repeats", array().cast(SPANS_TYPE)).alias("repeats"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats`, and drop fully duplicated documents."""
    annotated = find_repeats(
        docs.select("doc_id", "text", struct("*").alias("row")), min_bytes
    )
    first_span = get("repeats", 0)
    is_full_repeat = first_span.end - first_span.start == octet_length("row.text")
    return remove_spans(
        annotated.filter(~coalesce(is_full_repeat, lit(False))), "repeats"
    )


def _find_spans_by_document(
    texts: DataFrame, window: int, group_size: int
) -> DataFrame:
    with_anchors = texts.join(
        materialise(_find_recurring_anchors(texts, window)), "tie"
    )
    excerpts = materialise(
        _deduplicate_excerpts_locally(
            with_anchors, partial(_extract_excerpts, window=window)
        )
    )
    return _merge_document_spans(_find_repeated_spans(excerpts, window, group_size))


def _find_recurring_anchors(texts: DataFrame, window: int) -> DataFrame:
    """For each document hash (``tie``), return its anchor ``keys`` that recur in the corpus."""

    def extract_anchors(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            (doc_hash,) = numbers(chunk, "tie")
            for anchors in find_anchors(*to_utf8_buffer(chunk.column("text")), window):
                yield pa.record_batch(
                    {"key": anchors.keys, "tie": doc_hash[anchors.texts]}
                )

    def combine_anchors(batches: Batches) -> Batches:
        for batch in coalesce_batches(extract_anchors(batches), _COMBINED_BYTES):
            key, doc_hash = numbers(batch, "key", "tie")
            order = np.argsort(key, kind="stable")
            is_first = run_start_mask(key[order])
            # A key that recurs in this batch needs one unsalted row in the shuffle. Salt the rest.
            salted, recurs, keep_mask = np.empty((3, len(key)), bool)
            salted[order], recurs[order] = ~is_first, ~(
                is_first & np.roll(is_first, -1)
            )
            keep_mask[order] = run_start_mask(key[order], doc_hash[order])
            columns = {"key": key, "tie": doc_hash, "salted": salted, "recurs": recurs}
            yield pa.record_batch(columns).filter(keep_mask)

    anchors = texts.mapInArrow(
        combine_anchors, "key bigint, tie bigint, salted boolean, recurs boolean"
    )
    anchors = anchors.withColumn("salted", when(col("salted"), col("tie")))
    occurrences = count("*").over(Window.partitionBy("key", "salted"))
    recurring = anchors.withColumn("recurs", col("recurs") | (occurrences > 1)).filter(
        "recurs"
    )
    return recurring.groupBy("tie").agg(collect_set("key").alias("keys"))


def _extract_excerpts(batches: Batches, window: int) -> Batches:
    for chunk in split_batches(batches, "text"):
        doc_id, doc_hash = numbers(chunk, "doc", "tie")
        data, offsets = to_utf8_buffer(chunk.column("text"))
        recurring = np.sort(chunk.column("keys").flatten().to_numpy())
        for anchors in find_anchors(data, offsets, window):
            nearest = recurring.take(recurring.searchsorted(anchors.keys), mode="clip")
            is_recurring = nearest == anchors.keys
            rows, keys, positions, starts, ends = (
                column[is_recurring] for column in anchors
            )
            contents = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            span_cols = (
                doc_id[rows],
                doc_hash[rows],
                starts - offsets[rows],
                ends - offsets[rows],
            )
            yield build_excerpt_batch(*span_cols, keys, positions - starts, contents)


def _deduplicate_excerpts_locally(
    df: DataFrame, to_excerpts: Callable[[Batches], Batches] = iter
) -> DataFrame:
    """Convert rows to excerpts and resolve duplicates within each task, without a shuffle."""

    def deduplicate(batches: Batches) -> Batches:
        return map(
            settle_copies, coalesce_batches(to_excerpts(batches), _COMBINED_BYTES)
        )

    return df.mapInArrow(deduplicate, EXCERPTS_SCHEMA)


def _find_repeated_spans(
    excerpts: DataFrame, window: int, group_size: int
) -> DataFrame:
    resolved, sortable = [], []
    for width in (*_SPLIT_WIDTHS, None):
        resolved.append(excerpts.filter(col("bytes").isNull()))
        excerpts = excerpts.filter(col("bytes").isNotNull())
        sizes = excerpts.groupBy("key").count()
        hot_keys = width and materialise(
            sizes.filter(col("count") > group_size).select("key")
        )
        if not width or hot_keys.isEmpty():
            sortable.append(excerpts)
            break
        sortable.append(lookup_join(excerpts, hot_keys, "key", "left_anti"))
        skewed = lookup_join(excerpts, hot_keys, "key", "left_semi")
        excerpts = materialise(
            _deduplicate_excerpts_locally(_split_excerpts(skewed, window, width))
        )
    groups = reduce(DataFrame.unionByName, sortable)
    spans = map_groups(
        groups, ["key"], partial(repeated_spans, window=window), EXCERPTS_SCHEMA
    )
    return reduce(DataFrame.unionByName, resolved, spans).select(
        "doc", "tie", "start", "end"
    )


def _split_excerpts(excerpts: DataFrame, window: int, width: int) -> DataFrame:
    """Split excerpts into bands of ``width`` windows, keyed by all the bytes those windows share.

    Windows are assigned to bands by their start offset before the anchor, so equal windows stay
    together. At width 1 the key covers the whole window, and a group contains only duplicates.
    """
    anchor, band = col("anchor"), col("band")
    min_offset = window - (F.length("bytes") - anchor)
    bands = sequence(min_offset - min_offset % width, anchor, lit(width))
    band_end = least(band + width - 1, lit(window - anchor_length(window)))
    shared_bytes = substring("bytes", anchor - band + 1, window - (band_end - band))
    anchor_offset = least(anchor, band_end)
    length = window + anchor_offset - greatest(min_offset, band)
    start = col("start") + anchor - anchor_offset
    return excerpts.withColumn("band", explode(bands)).select(
        "doc",
        "tie",
        start.alias("start"),
        (start + length).alias("end"),
        xxhash64("key", band, shared_bytes).alias("key"),
        anchor_offset.alias("anchor"),
        substring("bytes", anchor - anchor_offset + 1, length).alias("bytes"),
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``repeats`` array."""
    doc_window = Window.partitionBy("doc", "tie").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(running_window))
        .groupBy("doc", "tie", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc", "tie")
        .agg(sort_array(collect_list("span")).alias("repeats"))
    )
