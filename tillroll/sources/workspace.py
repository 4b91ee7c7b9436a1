"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Compressed rows can be as small as three bytes, so cap the split size to limit rows per task.
_COMPACT_SPLIT_BYTES = 8 << 20

# Directories written by the active run_with_compressed_checkpoints call, or None outside of one.
_step_folders: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may only be left unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"tillroll-{uuid.uuid4().hex}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set; otherwise log a warning and return a new scratch path."""
    if output_dir:
        return output_dir
    scratch_dir = new_scratch_dir(spark)
    logging.getLogger("tillroll").warning(
        "No output folder was given; saving in %s", scratch_dir
    )
    return scratch_dir


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    When contexts overlap across threads, only a context that changed the value restores it.
    """
    previous = spark.conf.get(key)
    if previous == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each step, for a block whose results are checkpointed.

    Otherwise, shuffle files remain until the next garbage collection and accumulate in long jobs.
    """
    return session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory for reuse without recomputation."""
    if _step_folders.get() is not None:
        return _checkpoint_to_parquet(rows)
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context and unpersist it on exit.

    Lost partitions are recomputed and no files are left behind, which suits per-batch processing.
    The cache is materialized eagerly so that Spark chooses join strategies using the actual size.
    """
    rows.persist()
    try:
        rows.count()
        yield rows.select("*")
    finally:
        rows.unpersist()


def checkpoint_with_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with accurate size statistics, for lookup tables that are often small.

    A plain checkpoint inherits its plan's size estimate, which after a join is far too high to
    allow a broadcast.
    """
    if _step_folders.get() is not None:
        return _checkpoint_to_parquet(rows)
    with cached(rows) as cached_df:
        return checkpoint(cached_df)


def run_with_compressed_checkpoints(
    transform: Callable[..., DataFrame], rows: DataFrame, *args
) -> DataFrame:
    """Run ``transform(rows, *args)``, leaving only its compressed result on disk.

    Intermediate checkpoints are also written as compressed Parquet. They are deleted once the
    result is materialized, so ``transform`` must not expose them except through its return value.
    """
    spark = rows.sparkSession
    current_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = str(min(current_split_bytes, _COMPACT_SPLIT_BYTES))
    intermediate_dirs = []
    with (
        shuffle_cleanup(spark),
        session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes),
    ):
        token = _step_folders.set(intermediate_dirs)
        try:
            transformed_df = transform(rows, *args)
        finally:
            _step_folders.reset(token)
        result = _checkpoint_to_parquet(transformed_df)
    for scratch_dir in intermediate_dirs:
        files.remove_folder(spark, scratch_dir)
    return result


def _checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark)
    writer = rows.write.option("parquet.block.size", _COMPACT_SPLIT_BYTES)
    writer.parquet(scratch_dir, compression="zstd")
    if (intermediate_dirs := _step_folders.get()) is not None:
        intermediate_dirs.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(files.literally(scratch_dir))
