"""Tests for store data cleaning and reporting on small synthetic datasets."""

import pytest

from tests.compare import assert_rows
from tests.tables import deliver, make_store_line
from tillroll.functions.parsing import parse_timestamp
from tillroll.sources.catalog import SCHEMAS, STORE_LINES
from tillroll.sources.saved import SavedTables, load_table
from tillroll.store import audit, cleaning, queries, revenue
from tillroll.store.working_table import WorkingTable

# Chosen so that a second pass of either outlier treatment (z-score or IQR) would change the result.
QUANTITIES = [10] * 6 + [11, 12, 14, 16, 1000]


@pytest.fixture
def export(table):
    return table(
        STORE_LINES, "*", [make_store_line(quantityordered=str(q)) for q in QUANTITIES]
    )


def quantities(lines_df):
    return sorted(row.quantityordered for row in lines_df.collect())


def test_splits_contact_name_at_first_hyphen(table):
    names = [
        ("tran-minh", "Tran", "Minh"),
        ("mcKAY-aNN", "McKAY", "ANN"),
        ("de la cruz-ana-maria", "De la cruz", "Ana-maria"),
        (" éa–b", " éa–b", None),
        ("𠀋u-жан", "𠀋u", "Жан"),
        ("solo-", "Solo", ""),
        ("-solo", "", "Solo"),
        ("", "", None),
        (None, None, None),
    ]
    lines_df = table(STORE_LINES, "contactfullname", [name[:1] for name in names])
    assert_rows(cleaning.split_contact_name(lines_df.select("contactfullname")), names)


def test_contact_directory_normalizes_case_and_whitespace(table):
    name_variants = ["mcKAY-aNN", " MCKAY - ann ", "mcKAY-aNN", "mckay"]
    lines_df = table(
        STORE_LINES, "contactfullname", [(name,) for name in name_variants]
    )
    assert_rows(
        audit.contact_directory(lines_df),
        [("Mckay", "Ann", 3, 2), ("Mckay", None, 1, 1)],
    )


def test_space_is_not_counted_as_blank(table):
    lines_df = table(STORE_LINES, "sales", [("7",), ("",), (None,), (" ",)])
    assert_rows(audit.null_blank_counts(lines_df, ["sales"]), [(2,)])


def test_strict_cast_allows_nulls_but_rejects_invalid_values(table):
    assert cleaning.cast_columns(
        table(STORE_LINES, "msrp", [(None,)]), strict=True
    ).collect()
    with pytest.raises(Exception, match="Cannot retype msrp: '79.99'"):
        cleaning.cast_columns(
            table(STORE_LINES, "msrp", [("79.99",)]), strict=True
        ).collect()


def test_cleaning_steps_support_custom_schema(frame):
    lines_df = frame("buyer string, shipped string", [("vel/ana", "4/1/2021 0:00")])
    typed_df = cleaning.cast_columns(lines_df, parsers={"shipped": parse_timestamp})
    result_df = cleaning.split_contact_name(
        cleaning.add_date_parts(typed_df, "shipped"), "buyer", "/"
    )
    assert_rows(result_df.drop("buyer", "shipped"), [(2, 4, 2021, "Vel", "Ana")])


@pytest.mark.parametrize(
    ("msrp", "saved"), [(None, True), (" ", False), ("tbd", False)]
)
def test_typed_table_is_saved_only_if_all_values_are_castable(
    spark, tmp_path, msrp, saved
):
    deliver(tmp_path, STORE_LINES, "*", [make_store_line(), make_store_line(msrp=msrp)])
    report_df = queries.store_cast_check(spark, str(tmp_path), str(tmp_path / "typed"))
    assert report_df.filter("castable").count() == (7 if saved else 6)
    assert (tmp_path / "typed").exists() == saved


def test_malformed_lines_are_quarantined_with_raw_values(spark, tmp_path):
    invalid_line = make_store_line(ordernumber=" n/a", sales="2,418.60")
    deliver(
        tmp_path,
        STORE_LINES,
        "*",
        [make_store_line(), make_store_line(msrp=" "), invalid_line],
    )
    assert (
        queries.store_cast_columns(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 3
    )
    quarantine_df = load_table(spark, str(tmp_path / "out"), "quarantine")
    assert_rows(quarantine_df, [(*invalid_line, "ordernumber,sales")])
    saved_files = load_table(spark, str(tmp_path / "out")).inputFiles()
    assert spark.read.parquet(*saved_files).columns == [
        *SCHEMAS[STORE_LINES],
        "bad_columns",
    ]


def test_adding_columns_preserves_existing_columns(spark, export, tmp_path):
    working_table = WorkingTable(export, str(tmp_path))
    working_table.add_contact_names()
    working_table.add_date_parts()
    saved_df = load_table(spark, str(tmp_path))
    assert_rows(
        saved_df, [(*row, "Vel", "Ana", 4, 11, 2021) for row in export.collect()]
    )


def test_stepwise_cleaning_matches_clean_lines(export, tmp_path):
    working_table = WorkingTable(export, str(tmp_path))
    working_table.retype()
    working_table.add_contact_names()
    working_table.add_date_parts()
    assert_rows(
        working_table.treat_outliers("zscore"), cleaning.clean_lines(export).collect()
    )
    with pytest.raises(ValueError, match="already treated by zscore"):
        working_table.treat_outliers("iqr")


@pytest.mark.parametrize(
    ("treatment", "treated"),
    [("zscore", [*QUANTITIES[:-1], 101]), ("iqr", QUANTITIES[:-1])],
)
def test_outliers_are_treated_exactly_once(
    spark, export, tmp_path, stop_at_commit, treatment, treated
):
    working_table = WorkingTable(export, str(tmp_path))
    stop_at_commit(lambda tables: "outliers" in tables.progress)
    with pytest.raises(InterruptedError):
        working_table.treat_outliers(treatment)
    assert quantities(load_table(spark, str(tmp_path))) == QUANTITIES
    for _ in range(2):
        working_table.treat_outliers(treatment)
        assert quantities(load_table(spark, str(tmp_path))) == treated


def test_rerun_overwrites_clean_table(spark, tmp_path):
    output_dir = tmp_path / "clean"
    for orderdate in ("1/2/2020 0:00", "never"):
        deliver(tmp_path, STORE_LINES, "*", [make_store_line(orderdate=orderdate)])
        lines_df = queries.store_clean_table_iqr(spark, str(tmp_path), str(output_dir))
    assert lines_df.columns[:11] == list(SCHEMAS[STORE_LINES])
    assert_rows(lines_df.select("year_id"), [(2020,), (None,)])
    assert (
        SavedTables(spark, str(output_dir)).read_partitions("year_id", [2020]).count()
        == 1
    )


@pytest.mark.parametrize(
    "prepare", [lambda df: df, cleaning.clean_lines], ids=["raw", "clean"]
)
def test_revenues_equal_after_rounding_share_rank(table, prepare):
    sales = [
        ("11/1/2003 0:00", "Cars", "UK", "0.1"),
        ("11/2/2003 0:00", "Cars", "UK", "0.2"),
        ("11/3/2003 0:00", "Ships", "UK", "0.295"),
        ("10/1/2003 0:00", "Cars", "USA", "0.6"),
        ("1/1/2003 0:00", "Planes", "UK", "0.05"),
        ("11/1/2004 0:00", "Ships", "UK", "30"),
        ("12/1/2004 0:00", "Kites", "USA", "NaN"),
        ("never", "Kites", "USA", "1"),
    ]
    lines_df = prepare(table(STORE_LINES, "orderdate productline country sales", sales))
    month_ranks = revenue.month_rank_per_year(lines_df).drop("revenue").collect()
    assert month_ranks[:3] == [(2003, 10, 1), (2003, 11, 1), (2003, 1, 2)]
    assert month_ranks[3:] == [(2004, 12, 1), (2004, 11, 2), (None, None, 1)]
    assert revenue.month_rank_per_year(lines_df, top=1).count() == 4
    november_df = revenue.productline_rank_in_month(lines_df, top=1)
    assert_rows(november_df.select("productline"), [("Ships",)])
    top_ranked_df = revenue.best_productline_in_country(lines_df).select(
        "year_id", "productline"
    )
    assert_rows(top_ranked_df, [(2003, "Cars"), (2003, "Ships"), (2004, "Ships")])
