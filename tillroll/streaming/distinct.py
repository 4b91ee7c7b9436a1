"""Deduplication across micro-batches, with no time limit.

``dropDuplicates`` would keep every row in the state store indefinitely and send all duplicates of
a hot key to one task. Instead, previously seen rows are stored in a table partitioned by a time
period that is part of the deduplication key, and each batch is compared only with the partitions
that it touches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillroll.sources.saved import SavedTables, distinct_values


def get_new_rows(
    tables: SavedTables, name: str, batch: DataFrame, partition_column: str
) -> DataFrame:
    """Return the rows of a deduplicated batch that are not in the table, using null-safe equality.

    The table must be partitioned by ``partition_column``. The batch is read several times.
    """
    if name not in tables:
        return batch
    # Wrap each row in a struct to make the join null-safe.
    row_struct = struct(*batch.columns).alias("row")
    incoming = batch.select(row_struct)
    existing = tables.read_partitions(
        partition_column, distinct_values(batch, partition_column), name
    ).select(row_struct)
    # Semi join first so that Spark can broadcast a small batch to filter the table scan. A direct
    # anti join would have to shuffle the table.
    return incoming.join(
        existing.join(incoming, "row", "left_semi"), "row", "left_anti"
    ).select("row.*")
