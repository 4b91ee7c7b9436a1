"""Utilities for removing spans from text columns.

A span is a half-open range of UTF-8 byte offsets. The spans of a text must be sorted and
non-overlapping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    size,
    substring,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def count_covered_bytes(spans_col: str) -> Column:
    """Return the total number of bytes covered by the spans."""
    return aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, s: acc + s.end - s.start
    )


def remaining_bytes(text_col: str, spans_col: str) -> Column:
    """Return the exact bytes outside the spans, which may include partial characters.

    Null text is treated as empty.
    """
    return _text_outside_spans(text_col, spans_col, whole_characters=False).cast(
        "binary"
    )


def remove_spans(packed_df: DataFrame, spans_col: str) -> DataFrame:
    """Flatten the ``row`` struct into columns, removing the spans from each document's ``text``.

    Partially covered characters are removed entirely. ``n_chars`` is recomputed if present.
    Documents without spans are returned unchanged.
    """
    shortened = when(
        size(spans_col) > 0,
        _text_outside_spans("row.text", spans_col, whole_characters=True),
    )
    row = col("row").withField("text", coalesce("shortened", "row.text"))
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("shortened").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return packed_df.withColumn("shortened", shortened).select(inline(array(row)))


def _text_outside_spans(
    text_col: str, spans_col: str, whole_characters: bool
) -> Column:
    def extract_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _find_char_boundary(data, start, 1)
                end = _find_char_boundary(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        starts = array_prepend(col(spans_col).end, 0)
        return zip_with(
            starts, array_append(col(spans_col).start, F.length(data)), extract_gap
        )

    # Bind the bytes to a lambda variable so they are copied from the row once, not once per gap.
    return concat_ws(
        "",
        aggregate(
            array(), col(text_col).cast("binary"), lambda acc, _: acc, extract_gaps
        ),
    )


def _find_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Find the nearest character boundary, skipping at most three UTF-8 continuation bytes."""
    boundary = position + 3 * step
    for candidate in (position + 2 * step, position + step, position):
        is_continuation = substring(data, candidate + 1, 1).between(b"\x80", b"\xbf")
        boundary = when(is_continuation, boundary).otherwise(candidate)
    return boundary
