import csv
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_rows
from tests.tables import deliver, make_store_line
from tillroll.sources import files
from tillroll.sources.catalog import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
    STORE_LINES,
    InputError,
    validate_schemas,
    table_path,
)
from tillroll.sources.saved import (
    SavedTables,
    apply_once,
    attach_tables,
    load_table,
    save_table,
)
from tillroll.sources.workspace import (
    SHARED_FOLDER_SETTING,
    cached,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tillroll.store.queries import store_csv_load

HEADER = list(SCHEMAS[STORE_LINES])


def write_csv(path, rows, header=HEADER, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end)
        writer.writerows([header, *rows])


def test_table_can_be_overwritten_from_its_own_data(spark, frame, tmp_path):
    original_df = save_table(frame("n int", [(1,), (2,)]), str(tmp_path))
    save_table(original_df.filter("n > 1"), str(tmp_path))
    assert_rows(load_table(spark, str(tmp_path)), [(2,)])
    assert_rows(original_df, [(1,), (2,)])
    assert_rows(SavedTables(spark, str(tmp_path), version=1).read(), [(1,), (2,)])
    (unused_dir,) = SavedTables(spark, str(tmp_path)).unused_folders()
    assert all(unused_dir in file for file in original_df.inputFiles())


def test_writes_are_invisible_until_committed(spark, frame, tmp_path):
    save_table(frame("n int", [(1,)]), str(tmp_path))
    tables = SavedTables(spark, str(tmp_path))
    tables.append(frame("n int", [(2,)]))
    tables.replace(frame("note string", [("new",)]), "notes")
    assert_rows(load_table(spark, str(tmp_path)), [(1,)])
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path), "notes")
    tables.commit()
    assert_rows(load_table(spark, str(tmp_path)), [(1,), (2,)])
    assert_rows(load_table(spark, str(tmp_path), "notes"), [("new",)])


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = SavedTables(spark, str(tmp_path))
    stale_writer = SavedTables(spark, str(tmp_path))
    writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, frame, tmp_path
):
    tables = SavedTables(spark, str(tmp_path))
    initial_rows = [("2022-01", 1), ("2022-02", 2), ("2022-03", 3), (None, 4)]
    tables.replace(frame("month string, n int", initial_rows), partition_by="month")
    january_files = tables.read_partitions("month", ["2022-01"]).inputFiles()
    updates_df = frame("month string, n int", [("2022-02", 20), (None, 40)])
    tables.replace_partitions(updates_df, "month", ["2022-02", "2022-03", None])
    assert_rows(tables.read(), [("2022-01", 1), ("2022-02", 20), (None, 40)])
    assert january_files and set(january_files) < set(tables.read().inputFiles())


def test_apply_once_is_idempotent_per_position(spark, frame, tmp_path):
    df = frame("n int", [(1,)])
    for position in (0, 0, 1, 0, 1):
        apply_once(
            spark, str(tmp_path), "add", lambda tables: tables.append(df), position
        )
    assert load_table(spark, str(tmp_path)).count() == 2


def test_direct_parquet_read_fails_but_attached_table_is_queryable(
    spark, frame, tmp_path
):
    for value in (1, 2):
        save_table(frame("n int", [(value,)]), str(tmp_path))
    for path in (tmp_path, tmp_path / "rows"):
        with pytest.raises(AnalysisException):
            spark.read.parquet(str(path))
    session = spark.newSession()
    assert attach_tables(session, str(tmp_path), "numbers") == ["numbers"]
    assert_rows(session.sql("SELECT n FROM numbers"), [(2,)])


def test_finds_latest_version_without_directory_listing(spark, tmp_path, monkeypatch):
    tables = SavedTables(spark, str(tmp_path))
    probes = []
    is_file = files.is_file
    monkeypatch.delattr(files, "list_names")
    monkeypatch.setattr(
        files, "is_file", lambda *args: probes.append(args) or is_file(*args)
    )
    for version in range(1, 41):
        tables.commit()
        probes.clear()
        assert SavedTables(spark, str(tmp_path)).version == version
        assert len(probes) <= 2 * version.bit_length()


def test_appends_are_compacted_and_keep_latest_row_per_key(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.saved.FOLDERS_PER_MERGE", 3)
    tables = SavedTables(spark, str(tmp_path))
    for batch_id in range(10):
        rows = [(0, batch_id % 4, batch_id)] + [(1, 9, batch_id)] * (batch_id % 2)
        tables.append(
            frame("part int, key int, n int", rows), partition_by="part", key="key"
        )
    assert_rows(tables.read(), [(0, 0, 8), (0, 1, 9), (0, 2, 6), (0, 3, 7), (1, 9, 9)])
    assert len(tables.read().inputFiles()) == 5


def test_default_output_dir_is_logged(spark, caplog):
    assert resolve_output_dir(spark) in caplog.text


def test_schema_validation_reports_all_errors(spark, frame, tmp_path):
    deliver(tmp_path, PRODUCTS, "id", [(1,)])
    frame("order_id string", [("1",)]).write.parquet(table_path(str(tmp_path), ORDERS))
    validate_schemas(spark, str(tmp_path), {PRODUCTS: SCHEMAS[PRODUCTS]})
    error_pattern = (
        "order_id is string, not bigint; .*user_id is missing; .*items cannot be read"
    )
    with pytest.raises(InputError, match=error_pattern):
        validate_schemas(
            spark, str(tmp_path), {ORDERS: ["order_id", "user_id"], ITEMS: ["id"]}
        )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {SHARED_FOLDER_SETTING: "hdfs:///shared"}
    configured_session = SimpleNamespace(sparkContext=spark_context, conf=conf)
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_load_preserves_values(spark, tmp_path, line_end):
    # Synthetic edge cases that commonly break CSV parsers.
    values = [
        None,
        "",
        " ",
        " 007 ",
        "#1",
        "null",
        "\\N",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
    ]
    values += [
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "𠀋é",
        "\ufeffx",
        "a\0b",
        "x" * 50_000,
    ]
    rows = [(value,) * len(HEADER) for value in values] + [
        tuple(HEADER),
        make_store_line(),
        make_store_line(),
    ]
    write_csv(tmp_path / "in" / "a.csv", rows[:9], line_end=line_end)
    write_csv(tmp_path / "in" / "b.csv", rows[9:], line_end=line_end)
    write_csv(tmp_path / "in" / "c.csv", [], line_end=line_end)
    assert_rows(store_csv_load(spark, str(tmp_path / "in"), line_end=line_end), rows)


def test_each_input_dir_is_loaded_once(spark, tmp_path):
    write_csv(tmp_path / "monday" / "a.csv", [make_store_line(ordernumber="1")])
    write_csv(tmp_path / "tuesday" / "a.csv", [make_store_line(ordernumber="2")])
    for input_dir in ("monday", "tuesday", "monday/", "tuesday/../monday"):
        staged_df = store_csv_load(
            spark, f"{tmp_path}/{input_dir}", str(tmp_path / "staging")
        )
    assert_rows(staged_df.select("ordernumber"), [("1",), ("2",)])


def test_loads_late_file_once_and_rejects_modified_file(spark, tmp_path):
    def load():
        return store_csv_load(spark, str(tmp_path / "in"), str(tmp_path / "staging"))

    write_csv(tmp_path / "in" / "a.csv", [make_store_line(ordernumber="1")])
    load()
    write_csv(tmp_path / "in" / "b [late] 5%.csv", [make_store_line(ordernumber="2")])
    for _ in range(2):
        assert_rows(load().select("ordernumber"), [("1",), ("2",)])
    write_csv(tmp_path / "in" / "a.csv", [make_store_line()] * 2)
    with pytest.raises(InputError, match="a.csv has changed"):
        load()


@pytest.mark.parametrize(
    ("header", "row"),
    [
        (HEADER[::-1], make_store_line()),
        ([name.upper() for name in HEADER], make_store_line()),
        (HEADER[:-1], make_store_line()[:-1]),
        (HEADER, make_store_line()[:-1]),
    ],
    ids=["reordered header", "header in capitals", "short header", "short row"],
)
def test_malformed_file_fails_entire_batch(spark, tmp_path, header, row):
    write_csv(tmp_path / "in" / "good.csv", [make_store_line()])
    write_csv(tmp_path / "in" / "bad.csv", [row], header)
    with pytest.raises(Exception, match="bad.csv"):
        store_csv_load(spark, str(tmp_path / "in"), str(tmp_path / "staging"))
    assert SavedTables(spark, str(tmp_path / "staging")).version == 0
