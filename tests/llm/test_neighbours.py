"""Tests for top-k search against brute-force scoring of all candidates."""

import math

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tillroll.llm import queries
from tillroll.llm.neighbours import quantise_embeddings, top_inner_products

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, query_stride, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    for query_id, query in {
        (i, tuple(vector)) for i, vector in vectors if i % query_stride == 0
    }:
        candidates = [(i, vector) for i, vector in vectors if i != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def search_top_k(frame, rows, query_stride, k, **options):
    vectors_df = quantise_embeddings(
        with_conflicting_columns(frame(EMBEDDINGS_SCHEMA, rows), "vector", "cell")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % query_stride == 0), vectors_df, k, **options
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_rows(
        queries.similar_vectors(spark, sample_dir), brute_force_top_k(rows, 50, 5)
    )


def test_ties_duplicates_and_edge_cases_across_blocks(spread_frame):
    rng = np.random.default_rng(9)
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [None, 1.0],
        [math.nan],
        [math.inf, 0.0],
        [3e6, -3e6, 0.1],
    ]
    vectors = [
        *rng.integers(-2, 3, (120, 3)).astype(float).tolist(),
        *[[1.0, 2.0, 2.0]] * 60,
    ]
    rows = list(enumerate(vectors + edge_cases * 3, -30))
    rows += [rows[0], rows[1], (None, [9.0, 9.0, 9.0])]
    assert_rows(
        search_top_k(spread_frame, rows, 3, 4, block_values=60),
        brute_force_top_k(rows, 3, 4),
    )


def test_prunes_distant_clusters_before_cogroup(frame, monkeypatch):
    rng = np.random.default_rng(10)
    group_counts = []
    original_cogroup = GroupedData.cogroup
    points = np.repeat(np.eye(8), 80, axis=0) + rng.normal(0, 0.004, (640, 8))
    rows = list(enumerate(points.tolist()))

    def spy_cogroup(query_groups, candidate_groups):
        group_counts.extend([query_groups.count(), candidate_groups.count()])
        return original_cogroup(query_groups, candidate_groups)

    monkeypatch.setattr(GroupedData, "cogroup", spy_cogroup)
    result_df = search_top_k(frame, rows, 4, 3, block_values=160)
    assert_rows(result_df, brute_force_top_k(rows, 4, 3))
    num_blocks = group_counts[0].select("pack", "query_block").distinct().count()
    assert (
        num_blocks >= 8
        and group_counts[1].agg(F.sum("count")).first()[0] < len(rows) * num_blocks / 2
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(frame, count):
    rows = [(vec_id, [vec_id - 1.5]) for vec_id in range(count)]
    assert_rows(search_top_k(frame, rows, 2, 5), brute_force_top_k(rows, 2, 5))
