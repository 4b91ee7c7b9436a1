"""Helpers for building small test tables. All data is synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    LEDGER,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
    SEGMENTS,
    STORE_LINES,
    USERS,
    get_schema_ddl,
    table_path,
)

# A valid raw record from the store export.
STORE_LINE = dict(
    zip(
        SCHEMAS[STORE_LINES],
        "7,30,9.50,1,285.00,11/24/2021 0:00,10,vel-ana,Kites,Small,UK".split(","),
    )
)


def make_store_line(**overrides: str | None) -> tuple:
    """Return the default valid store record with the given fields overridden."""
    return tuple({**STORE_LINE, **overrides}.values())


def to_arrow(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table. Decimals, dates and timestamps may be given as strings."""
    rows = list(rows)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        pa.array([row[i] for row in rows]).cast(f.type)
        for i, f in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def make_frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows), schema)


def make_table(
    spark: SparkSession, name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    return make_frame(
        spark, get_schema_ddl(name), _expand_to_full_rows(name, columns, rows)
    )


def deliver(data_dir: Path, name: str, columns: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table by writing a new Parquet file to its directory."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    arrow_table = to_arrow(
        get_schema_ddl(name), _expand_to_full_rows(name, columns, rows)
    )
    pq.write_table(arrow_table, table_dir / f"part-{part_number:03}.parquet")


def corrupt_files(uris: Iterable[str]) -> None:
    """Corrupt files so that any job that reads them fails."""
    paths = [Path(unquote(urlparse(uri).path)) for uri in uris]
    assert paths
    for path in paths:
        path.write_text("Deliberately corrupted for the test.")


def _expand_to_full_rows(name: str, columns: str, rows: Iterable[tuple]) -> list[tuple]:
    """Expand rows of the given columns (``*`` for all) to the full schema, padding with nulls."""
    column_names = list(SCHEMAS[name]) if columns == "*" else columns.split()
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return [tuple(record.get(column) for column in SCHEMAS[name]) for record in records]


def write_empty_tables(data_dir: Path) -> None:
    for name in SCHEMAS:
        deliver(data_dir, name, "*", [])


def write_edge_case_tables(data_dir: Path, seed: int = 0, size: int = 300) -> None:
    """Write randomly sampled tables with many nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    for name, rows in _generate_edge_case_rows(rng, size).items():
        deliver(data_dir, name, "*", rows[: len(rows) // 2])
        deliver(data_dir, name, "*", rows[len(rows) // 2 :])


def _generate_edge_case_rows(rng: random.Random, size: int) -> dict[str, list[tuple]]:
    def sample_rows(*domains: list) -> list[tuple]:
        rows = [tuple(rng.choice(domain) for domain in domains) for _ in range(size)]
        return rows + rng.choices(rows, k=size // 10)

    def sample_keyed_rows(count: int, *domains: list) -> list[tuple]:
        return [
            (key, *(rng.choice(domain) for domain in domains))
            for key in range(-1, count)
        ]

    def make_skewed_keys(count: int) -> list[int]:
        return [*range(-1, count), 2**62] + [3] * (count // 2)

    boundary_dates = (
        "2019-01-01 2022-01-15 2022-04-16 2022-05-01 2022-03-13 2023-01-01 2023-07-01"
    )
    boundaries = [
        *map(datetime.fromisoformat, boundary_dates.split()),
        datetime(2024, 1, 1),
    ]
    offsets = [
        timedelta(hours=h, microseconds=us) for h in (-1, 0, 72) for us in (-1, 0, 1)
    ]
    load_times = [boundary + offset for boundary in boundaries for offset in offsets]
    timestamps = [
        *load_times,
        *(datetime(2021, month, 28) for month in range(1, 13)),
        None,
        None,
    ]
    dates = [ts and ts.date() for ts in timestamps]
    prices = [
        None,
        "0.00",
        "0.01",
        "-4.00",
        "4.00",
        "4.00",
        "10.05",
        "12.50",
        "33.33",
        "999.99",
    ]
    categories = [None, "", "Kites", "kites", "Kites ", "Décor", "𠀋"]

    # Deliberately malformed strings.
    malformed = [None, "", " ", "n/a", "1e3", "NaN", "7\n", "\t7", "٣", "--7"]
    integers = [
        *malformed,
        "12.5",
        "2147483648",
        *[" 7 ", "+007", "7", "-3", "10", "15", "20"] * 6,
    ]
    quantities = [
        *malformed,
        "900",
        "250",
        "-90",
        *map(str, range(10, 60)),
        *map(str, range(20, 50)),
    ]
    amounts = [
        *malformed,
        "2,418.60",
        ".5",
        "5.",
        *["1.005", "-1.005", " 52 ", "0", "+7.50", "100"] * 6,
    ]
    raw_dates = [
        None,
        "",
        "44521",
        "2021",
        "2/30/2021 0:00",
        "25/11/2022 0:00",
        "1/1/2021 24:00",
    ]
    raw_dates += [
        "0000-00-00 00:00:00",
        "2021-1-1 00:00:00",
        "2021-01-01T00:00:00",
        "1/1/21 0:00",
    ]
    raw_dates += [
        "11/30/2021 23:59",
        " 3/13/2022 0:30 ",
        "2022-11-01 00:00:00",
        "01/01/2023 00:00",
    ] * 8
    names = [
        None,
        "",
        "-",
        "zor",
        "zor-",
        "-zor",
        " vel - ana ",
        "VEL-ANA",
        "vel-ana-mira",
    ]
    names += ["éa–øb", "жар-вик", "𠀋u-𠀋v", 'a,"b"\\\tc\nd-e\r\nf']

    return {
        USERS: sample_keyed_rows(
            30,
            names,
            names,
            ["F", "F", "M", "M", "f", None],
            [None, -1, 12, 19, 20, 70],
            timestamps,
        ),
        PRODUCTS: sample_keyed_rows(15, names, categories, prices),
        ORDERS: sample_rows(
            make_skewed_keys(size // 3),
            [None, *make_skewed_keys(35)],
            [None, "", "Complete", "Complete", "complete", "Open"],
            timestamps,
            [None, 0, -1, 1, 2, 3],
            load_times,
        ),
        ITEMS: sample_rows(
            make_skewed_keys(size),
            [None, *make_skewed_keys(size // 3)],
            [None, *make_skewed_keys(17)],
            timestamps,
            prices,
            load_times,
        ),
        STORE_LINES: sample_rows(
            integers,
            quantities,
            amounts,
            integers,
            amounts,
            raw_dates,
            integers,
            names,
            categories,
            [None, "", "Small", "Medium", "Large", "SMALL"],
            [None, "UK", "UK", "uk", "UK ", "USA"],
        ),
        CUSTOMERS: sample_keyed_rows(40, names) + sample_keyed_rows(4, names),
        LEDGER: sample_rows(
            [None, *make_skewed_keys(45)],
            [None, *range(8)],
            dates,
            [
                None,
                float("nan"),
                float("inf"),
                0.0,
                -0.0,
                0.1,
                0.2,
                0.3,
                0.125,
                -2.675,
                50.0,
            ],
            load_times,
        ),
        SEGMENTS: [
            ("".join(digits), rng.choice([None, "Champions", "champions", "Lost"]))
            for digits in product("12345", repeat=3)
            if rng.random() < 0.8
        ]
        + [("555 ", "Champions"), ("", "Lost")],
    }
