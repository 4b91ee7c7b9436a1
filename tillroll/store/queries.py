"""Store audits, cleaning jobs and reports that run on the tables in a data directory.

Jobs that write a table take an ``output_dir``, by default a new directory under the shared output
directory, and return the table read back from storage. No job modifies the raw export.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.money import decimals_as_doubles
from tillroll.operators import outliers
from tillroll.sources.catalog import (
    ITEMS,
    LEDGER,
    STORE_LINES,
    ensure_parallelism,
    read_table,
    read_tables,
)
from tillroll.sources.csv_delivery import load_delivery
from tillroll.sources.saved import SavedTables, save_table
from tillroll.sources.workspace import cached, checkpoint, resolve_output_dir
from tillroll.store import audit, cleaning, revenue
from tillroll.store.cleaning import QUANTITY
from tillroll.store.working_table import WorkingTable

_LINE_KEY = ("ordernumber", "orderlinenumber")


def store_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Idempotently load a directory of CSV files into the all-string staging table.

    Here ``data_dir`` is the CSV delivery directory itself. All values are loaded unmodified.
    """
    return load_delivery(
        spark, data_dir, resolve_output_dir(spark, output_dir), line_end
    )


def store_null_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in the six required columns of the raw export."""
    return audit.null_blank_counts(_read_raw(spark, data_dir))


def store_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, empty, padded and distinct counts, max length and mode."""
    return audit.column_profile(_read_raw(spark, data_dir))


def store_repeated_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line keys that have exact duplicates or conflicting records."""
    return audit.find_duplicate_line_keys(_read_raw(spark, data_dir))


def store_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store's contacts, merging spellings that differ only in case or padding."""
    return audit.contact_directory(_read_raw(spark, data_dir))


def store_cast_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which columns pass a strict cast, and save the typed table only if all do."""
    raw = _read_raw_parallel(spark, data_dir)
    report = checkpoint(audit.cast_report(raw))
    if report.filter(~col("castable")).isEmpty():
        save_table(
            cleaning.cast_columns(raw, strict=True),
            resolve_output_dir(spark, output_dir),
        )
    return report


def store_cast_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all rows cast permissively, and the raw values of malformed rows to ``quarantine``."""
    tables = SavedTables(spark, resolve_output_dir(spark, output_dir))
    with cached(
        cleaning.cast_and_flag_malformed(_read_raw_parallel(spark, data_dir))
    ) as lines:
        tables.replace(lines.drop("raw_text"))
        malformed_lines = lines.filter(col("bad_columns") != "")
        tables.replace(
            malformed_lines.select("raw_text.*", "bad_columns"), "quarantine"
        )
    tables.commit()
    return tables.read()


def store_contact_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lower_rest: bool = False,
) -> DataFrame:
    """Add the contact's last and first name to a persisted working copy of the export."""
    lines = _working_table(spark, data_dir, output_dir).add_contact_names(lower_rest)
    return lines.select(
        *_LINE_KEY, "contactfullname", "contactlastname", "contactfirstname"
    )


def store_date_parts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the order's quarter, month and year to a persisted working copy of the export."""
    lines = _working_table(spark, data_dir, output_dir).add_date_parts()
    typed_lines = cleaning.cast_columns(lines, "orderdate")
    return typed_lines.select(*_LINE_KEY, "orderdate", "qtr_id", "month_id", "year_id")


def store_delete_iqr_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiplier: float = 1.5,
) -> DataFrame:
    """Delete rows whose quantity is an IQR outlier from a persisted working copy."""
    return _working_table(spark, data_dir, output_dir).treat_outliers("iqr", multiplier)


def store_update_zscore_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 2,
) -> DataFrame:
    """Replace z-score outliers in quantity with the mean in a persisted working copy."""
    return _working_table(spark, data_dir, output_dir).treat_outliers(
        "zscore", threshold
    )


def store_clean_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 2,
    lower_rest: bool = False,
) -> DataFrame:
    """Save the clean table, with z-score outliers in quantity replaced by the mean."""
    raw = _read_raw_parallel(spark, data_dir)
    lines = cleaning.clean_lines(raw, "zscore", threshold, lower_rest)
    return save_table(lines, resolve_output_dir(spark, output_dir))


def store_clean_table_iqr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiplier: float = 1.5,
) -> DataFrame:
    """Save the clean table, partitioned by year, with IQR outliers in quantity dropped."""
    lines = cleaning.clean_lines(_read_raw_parallel(spark, data_dir), "iqr", multiplier)
    return save_table(
        lines, resolve_output_dir(spark, output_dir), partition_by="year_id"
    )


def store_iqr_bounds(
    spark: SparkSession, data_dir: str, multiplier: float = 1.5
) -> DataFrame:
    """Compute the exact quartiles and IQR outlier bounds of the ordered quantity."""
    return decimals_as_doubles(
        outliers.iqr_bounds(_read_quantities(spark, data_dir), QUANTITY, multiplier)
    )


def store_iqr_outliers(
    spark: SparkSession, data_dir: str, multiplier: float = 1.5
) -> DataFrame:
    """Return the typed rows that the IQR rule would delete, with the bound that each violates."""
    return outliers.iqr_outliers(
        cleaning.cast_columns(_read_raw(spark, data_dir)), QUANTITY, multiplier
    )


def store_zscore_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 2
) -> DataFrame:
    """Return the quantities that are z-score outliers, with their z-scores."""
    outlier_lines = outliers.zscore_outliers(
        _read_quantities(spark, data_dir), QUANTITY, threshold
    )
    return outlier_lines.select(QUANTITY, "z_score")


def store_outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows flagged by either outlier rule, for review before any data is modified."""
    lines = _read_quantities(spark, data_dir).select(*_LINE_KEY, "sales", QUANTITY)
    return outliers.flag_outliers(lines, QUANTITY)


def store_zscore_until_stable(
    spark: SparkSession, data_dir: str, threshold: float = 3
) -> DataFrame:
    """Trim z-score outliers in quantity until none remain, and return per-iteration statistics."""
    iterations = outliers.trim_until_stable(
        _read_quantities(spark, data_dir), QUANTITY, threshold
    )
    return iterations.toDF(
        "round_no", "values_in", "mean_quantity", "stddev_quantity", "removed"
    )


def revenue_by_line_year_dealsize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store revenue by product line, year and deal size."""
    return decimals_as_doubles(
        revenue.revenue_by_line_year_dealsize(_read_raw(spark, data_dir))
    )


def store_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store revenue by product line, year and deal size, including all subtotals."""
    return decimals_as_doubles(revenue.revenue_subtotals(_read_raw(spark, data_dir)))


def month_rank_per_year(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Rank the months of each year by store revenue."""
    return decimals_as_doubles(
        revenue.month_rank_per_year(_read_raw(spark, data_dir), top)
    )


def productline_rank_in_month(
    spark: SparkSession, data_dir: str, month: int = 11, top: int | None = None
) -> DataFrame:
    """Rank product lines by revenue in one calendar month, by default November."""
    return decimals_as_doubles(
        revenue.productline_rank_in_month(_read_raw(spark, data_dir), month, top)
    )


def best_productline_in_country(
    spark: SparkSession, data_dir: str, country: str = "UK"
) -> DataFrame:
    """Return the top product line by revenue for each year in the given country."""
    return decimals_as_doubles(
        revenue.best_productline_in_country(_read_raw(spark, data_dir), country)
    )


def best_productline_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product line per country and year, with its revenue share."""
    return decimals_as_doubles(
        revenue.best_productline_per_country(_read_raw(spark, data_dir))
    )


def all_sources_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue across the web shop, the store and the customer ledger."""
    tables = read_tables(spark, data_dir, ITEMS, STORE_LINES, LEDGER)
    return decimals_as_doubles(revenue.all_sources_monthly_revenue(*tables))


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_LINES)


def _read_raw_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_read_raw(spark, data_dir))


def _read_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_columns(_read_raw(spark, data_dir), QUANTITY)


def _working_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> WorkingTable:
    return WorkingTable(
        _read_raw_parallel(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
