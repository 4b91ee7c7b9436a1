"""Idempotent writes and control totals for pipeline outputs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.util import inheritable_thread_target

from tillroll.functions.money import MONEY, decimals_as_doubles, sum_or_zero
from tillroll.sources import files
from tillroll.sources.catalog import table_path
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import resolve_output_dir


@dataclass(frozen=True)
class Output:
    """A table that a pipeline run writes to the subdirectory ``name``.

    ``control`` is summed over the saved rows to give a control total for comparing runs.
    ``settings`` records the parameters that the output depends on.
    """

    name: str
    build: Callable[[], DataFrame]
    control: Column
    settings: str = ""


@dataclass(frozen=True)
class Run:
    """A pipeline run that writes to ``output_dir``. ``edition`` is its input fingerprint."""

    spark: SparkSession
    edition: str
    output_dir: str

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        table_names: Iterable[str],
        output_dir: str | None,
    ) -> "Run":
        """Create a run by fingerprinting the current files of the given input tables."""
        fingerprint = files.fingerprint(
            spark, *[table_path(data_dir, name) for name in table_names]
        )
        return cls(spark, fingerprint, resolve_output_dir(spark, output_dir))

    def save(self, *outputs: Output) -> None:
        """Build and save outputs, skipping those committed with the same inputs and settings.

        Outputs are built concurrently so that small final stages do not leave the cluster idle.
        If one fails, the others are still saved before its error is raised.
        """
        with ThreadPoolExecutor(len(outputs)) as pool:
            inherit_session = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(inherit_session(self._save_one), output)
                for output in outputs
            ]
        for future in futures:
            future.result()

    def read(self, output: Output) -> DataFrame:
        """Read a saved output."""
        return self._tables(output).read()

    def control_totals(self, *outputs: Output) -> DataFrame:
        """Compute the ``row_count`` and ``control_total`` of each saved ``report``."""
        totals = [
            self.read(output).agg(
                lit(output.name).alias("report"),
                count("*").alias("row_count"),
                sum_or_zero(output.control.cast(MONEY))
                .cast("double")
                .alias("control_total"),
            )
            for output in outputs
        ]
        return reduce(DataFrame.unionByName, totals)

    def _save_one(self, output: Output) -> None:
        tables = self._tables(output)
        provenance = {"input": self.edition, "settings": output.settings}
        if tables.progress != provenance:
            tables.replace(decimals_as_doubles(output.build()))
            tables.progress = provenance
            tables.commit()

    def _tables(self, output: Output) -> SavedTables:
        return SavedTables(self.spark, files.join(self.output_dir, output.name))
