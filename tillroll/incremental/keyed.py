"""Persisted tables that let each batch read and write only the keys it contains."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillroll.sources.saved import MAIN_TABLE, SavedTables, distinct_values

NUM_BUCKETS = 16

_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A persisted table that is hash-partitioned by key and updated by appending files."""

    key: str
    name: str = MAIN_TABLE

    def read(self, tables: SavedTables) -> DataFrame:
        """Read all current rows."""
        return tables.read(self.name).drop(_BUCKET_COLUMN)

    def rows_for(self, tables: SavedTables, batch: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``batch``, which must have the table's columns.

        Only the matching buckets are scanned, and other keys are filtered out before any shuffle.
        """
        bucketed = self._placed(batch)
        buckets = (
            distinct_values(bucketed, _BUCKET_COLUMN) if self.name in tables else []
        )
        keys = batch.select(self.key).distinct()
        existing = tables.read_partitions(
            _BUCKET_COLUMN, buckets, self.name, bucketed.schema, keys
        )
        return existing.drop(_BUCKET_COLUMN)

    def put(self, tables: SavedTables, df: DataFrame) -> None:
        """Upsert by key: insert rows for new keys and replace all rows for existing keys."""
        tables.append(self._placed(df), self.name, _BUCKET_COLUMN, self.key)

    def add(self, tables: SavedTables, df: DataFrame) -> None:
        """Append rows without replacing existing rows for the same keys."""
        tables.append(self._placed(df), self.name, _BUCKET_COLUMN)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET_COLUMN, pmod(xxhash64(self.key), lit(NUM_BUCKETS)))
