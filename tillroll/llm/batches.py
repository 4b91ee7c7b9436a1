"""Handing Arrow batches to NumPy code in portions of bounded size."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]

# Working arrays are tens of times the size of their text. At this size they stay in the CPU cache.
CHUNK_BYTES = 1 << 18


def parse_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a DDL schema. It needs a session, so make it outside the tasks."""
    return to_arrow_schema(StructType.fromDDL(schema))


def split_batches(
    batches: Batches, column: str | int, size: int = CHUNK_BYTES
) -> Batches:
    """Cut batches so that a column of texts or arrays is at most ``size`` long, plus one value."""
    for batch in batches:
        values = batch.column(column)
        length = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        filled = lengths_to_offsets(length(values).fill_null(0).to_numpy())[:-1]
        for first, end in pairwise(run_offsets(filled // size)):
            yield batch.slice(first, end - first)


def coalesce_batches(batches: Batches, size: int) -> Batches:
    """Join small batches into ones of about ``size`` bytes."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.nbytes
        if held >= size:
            yield pa.concat_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def with_computed_columns(
    rows: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    inputs: Sequence[str],
    chunk_size: int = CHUNK_BYTES,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns of ``schema``, with one array or list from ``compute`` for each.

    It gets the input columns as Arrow arrays, in :func:`chunks` of the first. The ``dropped``
    columns are not sent back to the JVM.
    """
    added = StructType.fromDDL(schema)
    types = parse_arrow_schema(schema).types
    names = [name.lower() for name in rows.columns]
    sources = [names.index(name) for name in inputs]
    passing = [
        n for n, name in enumerate(names) if name not in [*added.names, *dropped]
    ]
    # Columns go by their positions in between, so that any name can pass.
    numbered = rows.toDF(*[f"_{number}" for number in range(len(names))])
    result = StructType([numbered.schema[number] for number in passing] + added.fields)

    def extend(batches: Batches) -> Batches:
        for chunk in split_batches(batches, sources[0], chunk_size):
            computed = compute(*chunk.select(sources).columns)
            new = [
                (
                    column.cast(kind)
                    if isinstance(column, pa.Array)
                    else pa.array(column, kind)
                )
                for column, kind in zip(computed, types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                chunk.select(passing).columns + new, result.names
            )

    extended = numbered.mapInArrow(extend, result)
    return extended.toDF(*[rows.columns[number] for number in passing], *added.names)


def with_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    also: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed from whole texts, with null as the empty text, and from ``also``."""

    def from_texts(texts: pa.Array, *others: pa.Array) -> Sequence:
        return compute(texts.cast(pa.string()).fill_null(""), *others)

    dropped = [] if keep_text else ["text"]
    return with_computed_columns(
        docs, schema, from_texts, ["text", *also], chunk_bytes, dropped
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    solve: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str | StructType,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``solve`` with batches of whole groups and the offsets of the groups within them.

    Unlike ``applyInArrow``, this makes one call for thousands of small groups. The keys are
    non-null numbers, and the caller sees to it that no group is too large for a task.
    """

    def whole_groups(batches: Batches) -> Batches:
        unfinished = None
        for batch in filter(len, batches):
            batch = (
                batch if unfinished is None else pa.concat_batches([unfinished, batch])
            )
            offsets = run_offsets(*numbers(batch, *keys))[:-1]
            if offsets[-1]:
                yield solve(batch.slice(0, offsets[-1]), offsets)
            unfinished = batch.slice(offsets[-1])
        if unfinished is not None:
            yield solve(unfinished, np.array([0, len(unfinished)]))

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(whole_groups, schema)
