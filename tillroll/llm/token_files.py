"""Sharded binary storage for a tokenized corpus, with random access to individual documents.

::

    <path>/shards/<range>-<number>-<attempt>.zst   see :mod:`.seekable`
    <path>/manifest/                               Parquet, one row per shard

Each frame stores one document's token ids as little-endian uint16, or uint32 if the vocabulary
requires it. A shard's label stores that dtype and the document ids. Each task attempt writes to
unique file names. The manifest is written last and lists only files from attempts that Spark
committed, so a lost executor leaves at most an orphaned file that is never read.
"""

import json
import math
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from pyspark.taskcontext import TaskContext

from tillroll.llm.arrays import lengths_to_offsets, run_offsets
from tillroll.llm.batches import Batches, parse_arrow_schema, split_batches
from tillroll.llm.encoding import TextEncoder
from tillroll.llm.seekable import FrameReader, FrameWriter
from tillroll.llm.tables import materialise
from tillroll.operators.ordering import running_totals
from tillroll.sources import files

SHARD_TOKENS = 1 << 23

# Target bytes of text per task. Larger tasks get a higher word cache hit rate.
_TASK_BYTES = 192 << 20
_READ_BYTES = 1 << 20

_SHARDS_SCHEMA = (
    "task int, number int, file string, first_doc_id bigint, last_doc_id bigint, "
    "n_docs bigint, n_tokens bigint"
)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_json: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the shards in ``doc_id`` order.

    ``path`` must be a new directory that PyArrow can access from every executor. Null text is
    treated as empty and yields only ``eos_id``. Rows with duplicate ids are all written, ordered by
    a hash of their text, and null ids sort last. A shard is closed once it reaches ``shard_tokens``
    and may exceed that size, as documents are never split. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    shards_dir = files.qualify_path(spark, files.join(path, "shards"))
    config = json.loads(tokenizer_json)
    added_ids = [token["id"] for token in config["added_tokens"]]
    dtype = (
        "<u2"
        if max(eos_id, *config["model"]["vocab"].values(), *added_ids) < 1 << 16
        else "<u4"
    )
    schema = parse_arrow_schema(_SHARDS_SCHEMA)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        documents = _encode_documents(
            batches, TextEncoder(tokenizer_json), eos_id, shard_tokens
        )
        for shard_index, shard_docs in groupby(documents, itemgetter(0)):
            file_name = f"{partition_id:06}-{shard_index:05}-{uuid.uuid4().hex}.zst"
            summary = _write_shard(shards_dir, file_name, shard_docs, dtype)
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "number": shard_index, **summary}], schema
            )

    total_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _TASK_BYTES)
    )
    # Including the input partition id lets duplicate rows be split across range partitions.
    input_df = docs_df.select(
        col("doc_id").cast("bigint"), "text", spark_partition_id().alias("from")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "from"]
    sorted_df = input_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards_df = materialise(sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA))
    offsets_df = running_totals(shards_df, ["task", "number"], ["n_tokens"])
    manifest_df = offsets_df.withColumnRenamed("n_tokens_before", "start")
    manifest_df.drop("task", "number", "n_tokens_total").write.parquet(
        files.join(path, "manifest")
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``, without decompressing other frames.

    ``start`` is the document's token offset in the corpus and ``n_tokens`` is its token count.
    ``ids`` holds the token ids as little-endian uint32 values. A corrupt frame fails the read.
    """
    shards_dir = files.qualify_path(spark, files.join(path, "shards"))
    requested_ids = (
        None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))
    )

    def read_partition(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            if requested_ids is None or _shard_may_contain(shard, requested_ids):
                yield from _read_shard(shards_dir, shard, requested_ids)

    manifest_df = spark.read.parquet(files.join(path, "manifest"))
    repartitioned_df = manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "start"
    )
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode_documents(
    batches: Batches, encoder: TextEncoder, eos_id: int, shard_tokens: int
) -> Iterator:
    """Yield ``(shard_index, doc_id, tokens)`` for each document."""
    shard_index = 0
    shard_size = 0
    eos_bytes = np.uint32(eos_id).tobytes()
    for chunk in split_batches(batches, "text"):
        encoded = encoder.encode(chunk.column("text").fill_null(""))
        for doc_id, token_bytes in zip(chunk.column("doc_id").to_pylist(), encoded):
            tokens = np.frombuffer(token_bytes + eos_bytes, np.uint32)
            yield shard_index, doc_id, tokens
            shard_size += len(tokens)
            if shard_size >= shard_tokens:
                shard_index, shard_size = shard_index + 1, 0


def _write_shard(
    shards_dir: str, file_name: str, documents: Iterable[tuple], dtype: str
) -> dict:
    fs, dir_path = _resolve_filesystem(shards_dir)
    fs.create_dir(dir_path)
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(
        f"{dir_path}/{file_name}", None, buffer_size=1 << 20
    ) as stream:
        writer = FrameWriter(stream)
        for _, doc_id, tokens in documents:
            writer.add(tokens.astype(dtype).tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(tokens)
        writer.finish(json.dumps({"dtype": dtype, "doc_ids": doc_ids}).encode())
    return {
        "file": file_name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": max(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        ),
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
    }


def _shard_may_contain(shard: dict, requested_ids: np.ndarray) -> bool:
    first = shard["first_doc_id"]
    last = shard["last_doc_id"]
    return first is not None and requested_ids.searchsorted(
        first
    ) < requested_ids.searchsorted(last, "right")


def _read_shard(
    shards_dir: str, shard: dict, requested_ids: np.ndarray | None
) -> Batches:
    fs, dir_path = _resolve_filesystem(shards_dir)
    with fs.open_input_file(f"{dir_path}/{shard['file']}") as stream:
        reader = FrameReader(stream)
        metadata = json.loads(reader.label)
        doc_ids = pa.array(metadata["doc_ids"], pa.int64())
        dtype = np.dtype(metadata["dtype"])
        lengths = reader.sizes // dtype.itemsize
        starts = shard["start"] + lengths_to_offsets(lengths)
        frame_indices = np.arange(len(doc_ids))
        if requested_ids is not None:
            frame_indices = np.flatnonzero(
                np.isin(doc_ids.drop_null().to_numpy(), requested_ids)
            )
        batch_offsets = run_offsets(
            lengths_to_offsets(reader.sizes[frame_indices])[:-1] // _READ_BYTES
        )
        for indices in np.split(frame_indices, batch_offsets[1:-1]):
            token_ids = [
                np.frombuffer(reader.read(i), dtype).astype("<u4").tobytes()
                for i in indices
            ]
            columns = [
                doc_ids.take(indices),
                starts[indices],
                lengths[indices],
                pa.array(token_ids, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop paths are not percent-encoded, but PyArrow expects an encoded URI.
    return FileSystem.from_uri(quote(uri, safe=":/@"))
