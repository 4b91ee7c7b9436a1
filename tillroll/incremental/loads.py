"""Exactly-once incremental loading of source tables, including late and out-of-order rows.

A manifest of ingested files is stored with the target tables. Each run groups the files missing
from the manifest into one *intake* and splits it into batches by ``loaded_at``. Each batch is
committed together with the intake's progress, so a restart completes an unfinished intake before
starting another, and a rerun returns the same table versions as the original run.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions.periods import in_period
from tillroll.sources import files
from tillroll.sources.catalog import read_files, table_path
from tillroll.sources.saved import SavedTables

_MERGED_FILES = "merged_files"


@dataclass(frozen=True)
class Batch:
    """The rows of an intake with ``start <= loaded_at < end``, by source table."""

    earlier_intakes: Callable[[str], DataFrame]
    intake: Mapping[str, DataFrame]
    start: datetime | None
    end: datetime | None

    def new(self, source: str) -> DataFrame:
        """Return the source table's rows in this batch."""
        return self.intake[source].filter(in_period("loaded_at", self.start, self.end))

    def earlier(self, source: str) -> DataFrame:
        """Return the source table's rows that were merged before this batch."""
        merged = self.intake[source].filter(~in_period("loaded_at", self.start, None))
        return self.earlier_intakes(source).unionByName(merged)


@dataclass(frozen=True)
class IncrementalRefresh:
    """Incrementally refreshes the tables at ``path`` from the ``sources`` in a data directory.

    ``split`` is either a cutoff date, which separates the loads before it from the rest, or a
    number of equal-duration batches. ``lookups`` are tables that the merge reads in full; a change
    to one also triggers an intake. If a merged file is modified or deleted (e.g. by compaction),
    a full refresh runs, unless the merge is idempotent (``repeatable``).
    """

    spark: SparkSession
    data_dir: str
    path: str
    sources: Sequence[str]
    split: date | int
    lookups: Sequence[str] = ()
    repeatable: bool = False

    def run(self, merge: Callable[[SavedTables, Batch], None]) -> list[SavedTables]:
        """Merge new data and return the table snapshots after each batch of the latest intake."""
        tables = SavedTables(self.spark, self.path)
        if tables.progress:
            self._finish_intake(tables, merge)
        if self._open_intake(tables):
            self._finish_intake(tables, merge)
        return [
            SavedTables(self.spark, self.path, v) for v in tables.progress["versions"]
        ]

    def _open_intake(self, tables: SavedTables) -> bool:
        """Record the new files and their batch boundaries. Return False if nothing has changed."""
        lookup_paths = [table_path(self.data_dir, name) for name in self.lookups]
        metadata = {
            "split": str(self.split),
            "lookups": files.fingerprint(self.spark, *lookup_paths),
        }
        listings = [
            files.list_data_files(
                self.spark, table_path(self.data_dir, source)
            ).withColumn("of", lit(source))
            for source in self.sources
        ]
        current_files = reduce(DataFrame.union, listings)

        def read_manifest() -> DataFrame:
            return tables.read(_MERGED_FILES).drop("intake")

        if tables.progress and not self.repeatable:
            has_stale_entries = not read_manifest().subtract(current_files).isEmpty()
            if has_stale_entries or tables.progress["split"] != metadata["split"]:
                tables.start_over()
        new_files = (
            current_files.subtract(read_manifest())
            if tables.progress
            else current_files
        )
        if (
            tables.progress.get("lookups") == metadata["lookups"]
            and new_files.isEmpty()
        ):
            return False

        intake_id = tables.progress.get("intake", 0) + 1
        tables.append(new_files.withColumn("intake", lit(intake_id)), _MERGED_FILES)
        tables.progress = {**metadata, "intake": intake_id, "versions": []}
        tables.progress["cuts"] = [
            boundary.isoformat() for boundary in self._cuts(tables)
        ]
        return True

    def _finish_intake(
        self, tables: SavedTables, merge: Callable[[SavedTables, Batch], None]
    ) -> None:
        versions = tables.progress["versions"]
        bounds = [None, *map(datetime.fromisoformat, tables.progress["cuts"]), None]
        pending_ranges = list(pairwise(bounds))[len(versions) :]
        intake = {
            source: self._rows(tables, source)
            for source in self.sources
            if pending_ranges
        }
        for start, end in pending_ranges:
            merge(
                tables,
                Batch(partial(self._rows, tables, latest=False), intake, start, end),
            )
            versions.append(tables.version + 1)
            tables.commit()

    def _rows(self, tables: SavedTables, source: str, latest: bool = True) -> DataFrame:
        """Read a source's files from the latest intake, or all earlier ones if not ``latest``."""
        intake_filter = (col("intake") == tables.progress["intake"]) == latest
        source_files = tables.read(_MERGED_FILES).filter(
            intake_filter & (col("of") == source)
        )
        paths = [path for (path,) in source_files.select("path").collect()]
        return read_files(self.spark, self.data_dir, source, paths)

    def _cuts(self, tables: SavedTables) -> list[datetime]:
        if isinstance(self.split, date):
            return [datetime.combine(self.split, time.min)]
        load_times = [
            self._rows(tables, source).select("loaded_at") for source in self.sources
        ]
        bounds = reduce(DataFrame.union, load_times).agg(
            F.min("loaded_at"), F.max("loaded_at")
        )
        min_ts, max_ts = bounds.first()
        if min_ts is None:
            return []
        return [
            min_ts + (max_ts - min_ts) * i // self.split for i in range(1, self.split)
        ]
