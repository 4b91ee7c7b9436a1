"""Date range filters that enable partition pruning."""

from datetime import date

from pyspark.sql import DataFrame

from tillroll.functions.periods import in_period

# Optional partition column holding the date of created_at.
CREATED_ON = "created_on"


def filter_created_between(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the rows created between ``start`` (inclusive) and ``end`` (exclusive).

    Spark cannot use Parquet statistics for ``TIMESTAMP_NTZ`` columns, so a filter on ``created_at``
    alone still scans every file. If the table is partitioned by date, other partitions are pruned.
    """
    condition = in_period("created_at", start, end)
    if CREATED_ON in df.columns:
        condition &= in_period(CREATED_ON, start, end)
    return df.filter(condition)
