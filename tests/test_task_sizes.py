"""Tests that memory-bound stages scale task count with row count without changing results."""

from math import ceil

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.tables import write_edge_case_tables
from tillroll import plain_sql
from tillroll.operators import ordering
from tillroll.operators.partitions import ROWS_PER_TASK_SETTING
from tillroll.operators.ranking import with_tiles
from tillroll.plans.publishing import publish_tables
from tillroll.registry import all_queries
from tillroll.sources.catalog import ITEMS, ORDERS, read_table, read_tables
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import checkpoint


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("top_categories_by_gender_age", [ITEMS, ORDERS]),
        ("category_monthly_metrics", [ITEMS, ORDERS]),
        ("monthly_revenue_reconciliation", [ITEMS, ORDERS]),
        ("order_item_count_mismatches", [ITEMS, ORDERS]),
        ("publish_named_tables", [ITEMS, ORDERS]),
        ("shop_analysis_run", [ITEMS, ORDERS]),
        ("monthly_product_profit_rank", [ITEMS]),
    ],
)
def test_task_count_scales_with_row_count(spark, tmp_path, name, tables):
    write_edge_case_tables(tmp_path, seed=4)
    session = spark.newSession()
    spark_context = spark.sparkContext
    row_count = sum(df.count() for df in read_tables(session, str(tmp_path), *tables))
    rows_per_task = max(row_count // (spark_context.defaultParallelism + 40), 1)
    session.conf.set(ROWS_PER_TASK_SETTING, rows_per_task)

    spark_context.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        result_df = all_queries()[name](session, str(tmp_path))
        assert (
            assert_matches_sql(
                result_df, plain_sql.load_sql_statement(name), str(tmp_path)
            )
            > 0
        )
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)

    tracker = spark_context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert ceil(row_count / rows_per_task) in {
        stage.numCompletedTasks for stage in stages if stage
    }


def test_ntiles_are_computed_in_bounded_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 20)
    session.conf.set(ROWS_PER_TASK_SETTING, 100)
    partition_sizes = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        partition_sizes.extend(
            size for _, size in checkpointed_df.groupBy("_slice").count().collect()
        )
        return checkpointed_df

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    input_df = session.range(0, 2000, numPartitions=4)
    result_df = with_tiles(input_df, {"up": input_df.id, "down": -input_df.id}, "id")
    assert_rows(result_df, [(n, 1 + n // 400, 5 - n // 400) for n in range(2000)])
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 500


def test_publishing_uses_smaller_input_splits_and_restores_conf(
    spark, tmp_path, monkeypatch
):
    write_edge_case_tables(tmp_path, seed=4)
    session = spark.newSession()
    original_replace = SavedTables.replace
    split_counts = {}
    session.conf.set(ROWS_PER_TASK_SETTING, 50)

    def count_order_splits():
        return read_table(session, str(tmp_path), ORDERS).rdd.getNumPartitions()

    def replace_spy(tables, df, name):
        split_counts[name] = count_order_splits()
        original_replace(tables, df, name)

    monkeypatch.setattr(SavedTables, "replace", replace_spy)
    default_split_count = count_order_splits()
    summary_df = publish_tables(session, str(tmp_path))
    assert (
        assert_matches_sql(
            summary_df, plain_sql.load_sql_statement("publish_tables"), str(tmp_path)
        )
        == 6
    )
    assert split_counts["dashboard"] > default_split_count == count_order_splits()
