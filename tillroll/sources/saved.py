"""Versioned Parquet tables with atomic commits.

Overwriting a directory deletes the old data before the new data is durable, and Spark cannot
overwrite a table that it is reading. Each write therefore goes to a new directory, and a small
versioned manifest lists the directories that make up the current tables::

    <path>/_versions/0000000002.json
    <path>/_tables/<table>/write=<number>-<id>/[<partition column>=<value>/]part-*.parquet

A job that fails before writing its manifest has no visible effect. The manifest records job
progress in the same commit, so a restart can skip exactly the work that was committed.
Parquet readers ignore names with a leading underscore, so reading the path directly fails instead
of mixing versions. Files are never deleted, and each path supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.sources import files

MAIN_TABLE = "rows"

# Compaction threshold: this many directories of one generation are merged into one of the next.
FOLDERS_PER_MERGE = 8

# Partition values are numbers or month labels, which Spark writes into directory names unescaped.
Partitions = Iterable[int | str | None]
Schema = StructType | str | None


class SavedTables:
    """A snapshot of the tables under a path, at the latest version by default.

    Writes are visible through this instance immediately, and to other readers after :meth:`commit`.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(files.read_text(spark, self._manifest())) if self.version else {}
        )
        self.progress: dict = manifest.get("progress", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __iter__(self):
        return iter(self._tables)

    def read(self, name: str = MAIN_TABLE, or_empty: Schema = None) -> DataFrame:
        """Read a table. A missing table raises an error unless ``or_empty`` provides a schema."""
        return self._read(name, self._folders(name), or_empty)

    def read_partitions(
        self,
        column: str,
        values: Partitions,
        name: str = MAIN_TABLE,
        or_empty: Schema = None,
        filter_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given partitions, optionally filtered by a semi join with ``filter_keys``."""
        suffixes = _partition_path_suffixes(column, values)
        folders = [
            folder for folder in self._folders(name) if folder.endswith(suffixes)
        ]
        return self._read(name, folders, or_empty, filter_keys)

    def replace(
        self, df: DataFrame, name: str = MAIN_TABLE, partition_by: str | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._tables.pop(name, None)
        self._write(df, name, partition_by)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Partitions, name: str = MAIN_TABLE
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        suffixes = _partition_path_suffixes(column, values)
        replaced_folders = [
            folder for folder in self._folders(name) if folder.endswith(suffixes)
        ]
        self._write(_rebalance(df, column), name, column, replaced_folders)

    def append(
        self,
        df: DataFrame,
        name: str = MAIN_TABLE,
        partition_by: str | None = None,
        key: str | None = None,
    ) -> None:
        """Append ``df`` to the table, or upsert it if ``key`` is given.

        A key must always map to the same partition. Small directories are compacted as they
        accumulate, so both directories per partition and rewrites per row grow logarithmically.
        """
        self._write(
            _rebalance(df, partition_by) if partition_by else df, name, partition_by
        )
        self._tables[name]["key"] = key
        generation = 0
        while folders_to_compact := self._piled_up(name, generation):
            generation += 1
            compacted_df = _rebalance(
                self._read(name, folders_to_compact), partition_by
            )
            self._write(
                compacted_df, name, partition_by, folders_to_compact, generation
            )

    def start_over(self) -> None:
        """Reset tables and progress so that the next version contains only subsequent writes."""
        self.progress, self._tables = {}, {}

    def commit(self) -> None:
        """Publish all pending writes and job progress as the next version."""
        manifest = json.dumps(
            {"progress": self.progress, "tables": self._tables}, indent=1
        )
        files.create_text(self.spark, self._manifest(self.version + 1), manifest)
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List write directories not referenced by this version, for external cleanup."""
        unused = []
        for name in self:
            used = {folder.partition("/")[0] for folder in self._folders(name)}
            existing = files.list_names(self.spark, self._location(name))
            unused += [
                self._location(name, folder)
                for folder in existing
                if folder not in used
            ]
        return unused

    def _read(
        self,
        name: str,
        folders: Iterable[str],
        or_empty: Schema = None,
        filter_keys: DataFrame | None = None,
    ) -> DataFrame:
        if name not in self:
            if or_empty is None:
                raise FileNotFoundError(f"No saved table {name!r} in {self.path}")
            return self.spark.read.schema(or_empty).parquet()
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self._location(name))
        df = reader.parquet(*[self._location(name, folder) for folder in folders])
        if filter_keys is not None:
            df = df.join(filter_keys, filter_keys.columns, "left_semi")
        if (
            metadata["key"]
            and len({folder.partition("/")[0] for folder in folders}) > 1
        ):
            latest_write = F.max("write").over(Window.partitionBy(metadata["key"]))
            df = df.withColumn("_latest", latest_write).filter(
                col("write") == col("_latest")
            )
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        name: str,
        partition_by: str | None,
        replaced_folders: Iterable[str] = (),
        generation: int = 0,
    ) -> None:
        metadata = self._tables.get(name, {"writes": 0, "key": None, "folders": {}})
        folder = f"write=w{metadata['writes']:010d}-{uuid.uuid4().hex}"
        df.write.parquet(self._location(name, folder), partitionBy=partition_by)
        new_folders = [folder]
        if partition_by is not None:
            entries = files.list_names(self.spark, self._location(name, folder))
            new_folders = [
                f"{folder}/{e}" for e in entries if e.startswith(f"{partition_by}=")
            ]
        for replaced_folder in replaced_folders:
            del metadata["folders"][replaced_folder]
        metadata["folders"] |= dict.fromkeys(new_folders, generation)
        metadata["writes"] += 1
        self._tables[name] = metadata | {"schema": df.schema.jsonValue()}

    def _piled_up(self, name: str, generation: int) -> list[str]:
        by_partition = defaultdict(list)
        for folder, folder_generation in self._folders(name).items():
            if folder_generation == generation:
                by_partition[folder.partition("/")[2]].append(folder)
        return [
            f
            for group in by_partition.values()
            if len(group) >= FOLDERS_PER_MERGE
            for f in group
        ]

    def _folders(self, name: str) -> dict[str, int]:
        return self._tables[name]["folders"] if name in self else {}

    def _location(self, name: str, *parts: str) -> str:
        return files.join(self.path, "_tables", name, *parts)

    def _manifest(self, version: int | None = None) -> str:
        return files.join(
            self.path, "_versions", f"{version or self.version:010d}.json"
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few existence checks avoid listing every manifest.
        """

        def is_missing(version: int) -> bool:
            return not files.is_file(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the saved data."""
    tables = SavedTables(df.sparkSession, path)
    tables.replace(df, partition_by=partition_by)
    tables.commit()
    return tables.read()


def load_table(spark: SparkSession, path: str, name: str = MAIN_TABLE) -> DataFrame:
    """Read the latest version of a saved table."""
    return SavedTables(spark, path).read(name)


def attach_tables(
    spark: SparkSession, path: str, main_view_name: str = MAIN_TABLE
) -> list[str]:
    """Register the tables at ``path`` as temporary views and return the view names.

    All views are pinned to the current version until the path is attached again.
    """
    tables = SavedTables(spark, path)
    views = {
        main_view_name if name == MAIN_TABLE else name: tables.read(name)
        for name in tables
    }
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)
    return list(views)


def apply_once(
    spark: SparkSession,
    path: str,
    step: str,
    apply_change: Callable[[SavedTables], None],
    sequence_number: int = 1,
) -> SavedTables:
    """Apply a change idempotently, skipping it if already committed, and return the current tables.

    A recurring step passes an increasing ``sequence_number``, such as a batch id, and is skipped
    for any value up to and including the last one committed.
    """
    tables = SavedTables(spark, path)
    if step not in tables.progress or tables.progress[step] < sequence_number:
        apply_change(tables)
        tables.progress[step] = sequence_number
        tables.commit()
    return tables


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column to identify the affected partitions."""
    return [value for (value,) in df.select(column).distinct().collect()]


def _rebalance(df: DataFrame, column: str | None) -> DataFrame:
    """Rebalance so that small partitions produce one file and large ones are split across tasks."""
    return df.hint("rebalance", column) if column else df.hint("rebalance")


def _partition_path_suffixes(column: str, values: Partitions) -> tuple[str, ...]:
    return tuple(
        f"/{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values
    )
