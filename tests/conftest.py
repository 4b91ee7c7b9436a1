"""Fixtures shared by all tests."""

import os
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.tables import make_frame, make_table
from tillroll.operators.joins import MIN_HOT_ROWS_SETTING
from tillroll.sources.saved import SavedTables

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of tiny stages, too short to benefit from higher JIT tiers.
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    """Return a session that uses cluster-scale query plans for small tables, in a DST time zone.

    Automatic broadcast joins and partition coalescing are disabled, and hot keys are salted.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(MIN_HOT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.session.timeZone", "America/Havana")
    return session


@pytest.fixture
def lossy_spark(spread_spark, monkeypatch) -> SparkSession:
    """Simulate executor loss by dropping all shuffle output and cached blocks after each action."""
    spark_env = spread_spark._jvm.org.apache.spark.SparkEnv.get()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spread_spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            DataFrame, name, with_executor_loss(getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
    return spread_spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a DDL schema and tuples."""
    return partial(make_frame, spark)


@pytest.fixture
def spread_frame(spread_spark) -> Callable[..., DataFrame]:
    return partial(make_frame, spread_spark)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Build an input table from a subset of its columns, filling the rest with nulls."""
    return partial(make_table, spark)


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Simulate a killed job by raising on the first commit that matches a condition."""
    original_commit = SavedTables.commit

    def inject_failure(
        condition: Callable[[SavedTables], bool], after: bool = False
    ) -> None:
        def failing_commit(tables: SavedTables) -> None:
            if not condition(tables):
                return original_commit(tables)
            monkeypatch.setattr(SavedTables, "commit", original_commit)
            if after:
                original_commit(tables)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(SavedTables, "commit", failing_commit)

    return inject_failure
