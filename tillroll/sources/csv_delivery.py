"""Ingestion of CSV deliveries into the string-typed staging table that feeds the cleaning step."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files
from tillroll.sources.catalog import STORE_LINES, InputError, get_schema_ddl
from tillroll.sources.saved import SavedTables

_LOADED_FILES_TABLE = "loaded_files"


def read_delivery(
    spark: SparkSession, paths: Iterable[str], line_sep: str = "\n"
) -> DataFrame:
    """Read UTF-8 CSV files with the store schema, preserving values exactly.

    An empty field is null and ``""`` is the empty string. Quotes are escaped by doubling. Quoted
    values may span lines, so each file is read by a single task. The read fails if a header does
    not match the schema exactly or a row has the wrong number of fields.
    """
    # Header validation follows spark.sql.caseSensitive. Use a new session to isolate the setting.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    return case_sensitive_spark.read.csv(
        [files.literally(path) for path in paths],
        schema=get_schema_ddl(STORE_LINES),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding="UTF-8",
        multiLine=True,
        lineSep=line_sep,
        escape='"',
        # Defaults to the NUL character, which would then be stripped from quoted values.
        charToEscapeQuoteEscaping='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # Spark reads any value equal to nullValue as null, including "" by default. A sentinel
        # that appears in no file ensures that only unquoted empty fields become null.
        nullValue=uuid.uuid4().hex,
    )


def load_delivery(
    spark: SparkSession, delivery_dir: str, staging_dir: str, line_sep: str = "\n"
) -> DataFrame:
    """Atomically append a directory's new files to the staging table and return the table.

    Files are tracked by path, so a rerun loads only new files. A previously loaded file whose size
    has changed raises :class:`InputError`, because its existing rows cannot be identified.
    """
    staging = SavedTables(spark, staging_dir)
    source_files = files.list_data_files(spark, delivery_dir).select("path", "length")
    loaded_files = staging.read(_LOADED_FILES_TABLE, or_empty=source_files.schema)
    new_files = source_files.subtract(loaded_files)
    if changed_file := new_files.join(loaded_files, "path", "left_semi").first():
        raise InputError(f"{changed_file.path} has changed since it was loaded")
    if paths := [row.path for row in new_files.collect()]:
        staging.append(read_delivery(spark, paths, line_sep))
        staging.append(new_files, _LOADED_FILES_TABLE)
        staging.commit()
    return staging.read(or_empty=get_schema_ddl(STORE_LINES))
