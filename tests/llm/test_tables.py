"""Tests for the intermediate tables materialised between steps."""

from tests.compare import assert_rows
from tillroll.llm.tables import materialise, materialise_with_cleanup
from tillroll.sources import files


def test_cleanup_removes_only_intermediate_tables(spark):
    input_df = materialise(spark.range(2))
    intermediate_files = []
    original_conf = spark.conf.getAll

    def duplicate_rows(df):
        materialised_df = materialise(df)
        intermediate_files.extend(materialised_df.inputFiles())
        return materialised_df.union(df)

    assert_rows(materialise_with_cleanup(duplicate_rows, input_df), [(0,), (1,)] * 2)
    assert intermediate_files and not any(
        files.is_file(spark, path) for path in intermediate_files
    )
    assert input_df.count() == 2 and spark.conf.getAll == original_conf
