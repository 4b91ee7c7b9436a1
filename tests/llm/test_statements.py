"""Tests for corpus queries that have a plain SQL equivalent, on sample and edge-case data."""

import random

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)
from tests.tables import make_frame
from tillroll import plain_sql
from tillroll.registry import all_queries

QUERIES = all_queries(["tillroll.llm.queries"])
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_sql_statement(name)]

# URLs made up for these tests.
URLS = [
    None,
    "",
    "example.com/en/",
    "http://EXAMPLE.com/en/a?next=http://a.net/es/",
    "https://a.www.example.com/en/#top",
    "http://notexample.com/en/",
    "http://a.net/es",
    "://net/fr/",
    "http://a.com?/en/",
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(40)
    data_dir = tmp_path_factory.mktemp("awkward_corpus")
    chain = [generate_text(rng, 200)]
    for _ in range(6):
        chain.append(replace_random_words(rng, chain[-1], 2))
    docs = [
        *enumerate(EDGE_CASE_TEXTS + chain[::-1]),
        (None, chain[0]),
        (3, "one"),
        (3, chain[2]),
    ]
    items = [
        (10, chain[0][:200]),
        (9, chain[0][100:300].upper()),
        (None, "one"),
        (2, "we ll"),
    ]
    vectors = [
        (n, [rng.choice([-0.5, 0.0, 0.3]) for _ in range(3)]) for n in range(120)
    ]
    vectors += [
        vectors[50],
        (150, None),
        (200, [1.0, None, 1.0]),
        (7, [float("nan")] * 3),
    ]
    tables = {
        "documents": (DOCS_SCHEMA, docs),
        "benchmark": (
            "item_id bigint, text string",
            [*items, items[0], (4, None), (5, "?")],
        ),
        "embeddings": (
            "vec_id bigint, embedding array<float>",
            [*vectors, (None, [9.0] * 3)],
        ),
        "pages": (
            "page_id bigint, url string",
            [*enumerate(URLS), (3, URLS[3]), (None, URLS[4])],
        ),
    }
    for name, (schema, rows) in tables.items():
        make_frame(spark, schema, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    assert (
        assert_matches_sql(result_df, plain_sql.load_sql_statement(name), sample_dir)
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spread_spark, awkward_dir, name):
    result_df = QUERIES[name](spread_spark, awkward_dir)
    assert (
        assert_matches_sql(result_df, plain_sql.load_sql_statement(name), awkward_dir)
        > 0
    )
