"""A persisted working copy of the export, cleaned in transactional steps."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillroll.sources.saved import MAIN_TABLE, SavedTables
from tillroll.store import cleaning
from tillroll.store.cleaning import Treatment


@dataclass(frozen=True)
class WorkingTable:
    """A working copy of ``raw`` stored at ``path``, created by the first step that runs.

    Each step updates the table atomically and returns it read back from storage. Steps already
    committed with the same settings are skipped, so an interrupted pipeline is safe to rerun.
    """

    raw: DataFrame
    path: str

    def retype(self) -> DataFrame:
        """Cast the numeric columns and the order date to their target types."""
        return self._edit("retype", cleaning.cast_columns)

    def add_contact_names(self, lower_rest: bool = False) -> DataFrame:
        """Add the contact's last and first name, or overwrite them if ``lower_rest`` changed."""
        transform = partial(cleaning.split_contact_name, lower_rest=lower_rest)
        return self._edit(
            "contact names", transform, "lower rest" if lower_rest else "as typed"
        )

    def add_date_parts(self) -> DataFrame:
        """Add the quarter, month and year of the order date."""
        return self._edit("date parts", cleaning.add_date_parts)

    def treat_outliers(
        self, treatment: Treatment, limit: float | None = None
    ) -> DataFrame:
        """Replace or delete quantity outliers, casting the columns first if needed.

        Only one treatment can be applied to a table, and only once. A second pass would use the
        narrower spread of the treated data and misclassify normal quantities as outliers.
        """
        limit = (
            cleaning.DEFAULT_OUTLIER_THRESHOLDS[treatment] if limit is None else limit
        )
        requested = f"{treatment} {limit:g}"
        applied = SavedTables(self.raw.sparkSession, self.path).progress.get(
            "outliers", requested
        )
        if applied != requested:
            raise ValueError(
                f"The outliers in {self.path} were already treated by {applied}"
            )
        self.retype()
        transform = partial(cleaning.treat_outliers, treatment=treatment, limit=limit)
        return self._edit("outliers", transform, requested)

    def _edit(
        self, step: str, transform: Callable[[DataFrame], DataFrame], settings: str = ""
    ) -> DataFrame:
        tables = SavedTables(self.raw.sparkSession, self.path)
        if tables.progress.get(step) != settings:
            tables.replace(
                transform(tables.read() if MAIN_TABLE in tables else self.raw)
            )
            tables.progress[step] = settings
            tables.commit()
        return tables.read()
