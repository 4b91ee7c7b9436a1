"""Declared schemas and batch and streaming readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a directory or a single
file. A table directory may be partitioned, for example by ``loaded_at`` or the ``created_on`` date.
"""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

USERS = "web_users"
PRODUCTS = "web_products"
ORDERS = "web_orders"
ITEMS = "web_order_items"
STORE_LINES = "store_lines_raw"
CUSTOMERS = "rfm_customers"
LEDGER = "rfm_order_lines"
SEGMENTS = "segment_score"

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per registered user; id is unique.
    USERS: {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "age": "int",
        "created_at": "timestamp_ntz",
    },
    # One row per product; id is unique.
    PRODUCTS: {
        "id": "bigint",
        "name": "string",
        "category": "string",
        "cost": "decimal(18,2)",
    },
    # One row per order per load, so a re-sent order has multiple rows.
    ORDERS: {
        "order_id": "bigint",
        "user_id": "bigint",
        "status": "string",
        "created_at": "timestamp_ntz",
        "num_of_item": "int",
        "loaded_at": "timestamp_ntz",
    },
    # One row per unit sold.
    ITEMS: {
        "id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "created_at": "timestamp_ntz",
        "sale_price": "decimal(18,2)",
        "loaded_at": "timestamp_ntz",
    },
    # One row per order line of the store's manually maintained export; all columns are strings.
    STORE_LINES: {
        "ordernumber": "string",
        "quantityordered": "string",
        "priceeach": "string",
        "orderlinenumber": "string",
        "sales": "string",
        "orderdate": "string",
        "msrp": "string",
        "contactfullname": "string",
        "productline": "string",
        "dealsize": "string",
        "country": "string",
    },
    # The customer list; may contain duplicate customers.
    CUSTOMERS: {
        "customer_id": "bigint",
        "customer_name": "string",
    },
    # The customer ledger, one row per sale line.
    LEDGER: {
        "customer_id": "bigint",
        "order_id": "bigint",
        "order_date": "date",
        "sales": "double",
        "loaded_at": "timestamp_ntz",
    },
    # Maps each three-digit RFM code to a segment; scores is unique.
    SEGMENTS: {
        "scores": "string",
        "segment": "string",
    },
}

FILES_PER_BATCH = 1000


class InputError(ValueError):
    """Raised when an input table is missing or lacks the columns a job requires."""


def get_schema_ddl(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(get_schema_ddl(name)).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: Iterable[str]
) -> DataFrame:
    """Read specific files of a table, deriving partition values from their paths."""
    reader = spark.read.schema(get_schema_ddl(name))
    base_path = table_path(data_dir, name)
    if not files.is_file(spark, base_path):
        reader = reader.option("basePath", base_path)
    return reader.parquet(*map(files.literally, paths)).select(*SCHEMAS[name])


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly read table if its input splits would use fewer than half of the cores.

    Useful before expensive per-row work, such as casting and rewriting the export. Larger tables
    already have enough splits and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that processes each file once, as it arrives."""
    reader = spark.readStream.schema(get_schema_ddl(name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = files.join(data_dir, f"{name}.{{parquet}}")
    # By default the source skips files over a week older than the newest one seen, which would
    # drop backfilled files moved into the directory with their original modification times.
    return reader.option("maxFileAge", "36500d").parquet(path)


def validate_schemas(
    spark: SparkSession, data_dir: str, required_columns: Mapping[str, Iterable[str]]
) -> None:
    """Raise :class:`InputError` listing any required columns that are missing or mistyped.

    Reading with a declared schema would fill missing columns with nulls and only detect type
    mismatches mid-job. This check reads just one Parquet footer per table.
    """
    errors = []
    for name, columns in required_columns.items():
        try:
            actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        except AnalysisException as error:
            errors.append(f"{name} cannot be read ({error.getCondition()})")
            continue
        for column in columns:
            expected_type = SCHEMAS[name][column]
            if column not in actual_types:
                errors.append(f"{name}.{column} is missing")
            elif actual_types[column] != expected_type:
                errors.append(
                    f"{name}.{column} is {actual_types[column]}, not {expected_type}"
                )
    if errors:
        raise InputError(f"Unusable input in {data_dir}: {'; '.join(errors)}")
