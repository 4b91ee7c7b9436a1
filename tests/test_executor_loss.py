"""Test multi-step jobs when all shuffle files and cached blocks are lost after each step."""

import pytest

from tests.compare import assert_matches_sql
from tests.tables import write_edge_case_tables
from tillroll import plain_sql
from tillroll.registry import all_queries


@pytest.mark.parametrize(
    "name",
    ["rfm_scores", "product_abc_classes", "product_pairs", "category_metrics_refresh"],
)
def test_result_is_unchanged_after_executor_loss(lossy_spark, tmp_path, name):
    write_edge_case_tables(tmp_path, seed=4)
    result_df = all_queries()[name](lossy_spark, str(tmp_path))
    assert (
        assert_matches_sql(result_df, plain_sql.load_sql_statement(name), str(tmp_path))
        > 0
    )
