"""Shuffle partition sizing by row count, for stages that hold their rows in memory.

Spark coalesces shuffle partitions by compressed size. Narrow rows need about twenty times that
much memory to aggregate, sort and join, so such stages set their partition count explicitly.
Use :func:`small_tasks` to cap the partition size of scans and implicit shuffles.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.workspace import session_setting

ROWS_PER_TASK_SETTING = "spark.tillroll.rowsPerTask"
_ROWS_PER_TASK_DEFAULT = "500000"

# Upper bound on the size of a narrow row in a Parquet file or a compressed shuffle.
_BYTES_PER_ROW = 32


def task_count(*dfs: DataFrame, times: int = 1) -> int:
    """Return the task count for the total rows multiplied by ``times``, at least one per core.

    This triggers a count, so the inputs should be stored tables or checkpointed DataFrames.
    """
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(task_count_by_rows(*dfs, times=times), num_cores)


def task_count_by_rows(*dfs: DataFrame, times: int = 1) -> int:
    """Like :func:`task_count`, but with a minimum of one task regardless of the core count."""
    spark = dfs[0].sparkSession
    row_count = times * reduce(DataFrame.union, (df.select() for df in dfs)).count()
    return max(ceil(row_count / _rows_per_task(spark)), 1)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file split and coalesced shuffle partition sizes to suit narrow rows.

    Applies to actions run inside the block. Unlike an explicit repartition, this allows partial
    aggregation before the shuffle. Session settings already below the cap are preserved.
    """
    max_bytes = _BYTES_PER_ROW * _rows_per_task(spark)

    def cap_setting(key: str) -> AbstractContextManager[None]:
        current_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
            spark.conf.get(key)
        )
        return session_setting(spark, key, str(min(current_bytes, max_bytes)))

    with (
        cap_setting("spark.sql.files.maxPartitionBytes"),
        cap_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
        cap_setting("spark.sql.adaptive.coalescePartitions.minPartitionSize"),
    ):
        yield


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, _ROWS_PER_TASK_DEFAULT))
