"""Helpers for reading corpus tables and materialising intermediate results as scratch tables."""

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files
from tillroll.sources.catalog import table_path
from tillroll.sources.workspace import new_scratch_dir, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_interim_tables: ContextVar[list[str]] = ContextVar("interim_tables")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the corpus directory."""
    return bool(files.list_names(spark, table_path(data_dir, name)))


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a new table in the session's shared directory and read it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed, columnar and of known
    size. Spark cleans up the upstream shuffle files as soon as the write completes, so a multi-step
    job only needs enough disk space for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark)
    # Small batches and row groups keep task memory low and the files splittable.
    with (
        session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"),
        session_setting(spark, _ARROW_BATCH_BYTES_CONF, "8m"),
    ):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    _interim_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_cleanup(build_fn: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialise the result of ``build_fn``, then delete the intermediate tables it created."""
    interim_paths = []
    context_token = _interim_tables.set(interim_paths)
    try:
        df = build_fn(*args)
    finally:
        _interim_tables.reset(context_token)
    result_df = materialise(df)
    for path in interim_paths:
        files.remove_folder(result_df.sparkSession, path)
    return result_df
