"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import group_links, queries
from tillroll.llm.chosen_paths import NUM_PERMUTATIONS, Forest, build_sketches
from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillroll.llm.shingles import minhash_signatures


def get_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def build_root_lookup(edges):
    parents = {}

    def find_root(node):
        while parents.get(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return find_root


def brute_force_duplicate_groups(rows, threshold_pct):
    shingle_sets = [get_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    find_root = build_root_lookup(
        (rows[a][0], rows[b][0])
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    )
    return [
        (i, len(shingles), find_root(i), find_root(i) == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 85
    )
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_edge_cases_transitive_chains_and_groups_exceeding_block_size(spread_spark):
    rng = random.Random(2)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 50_000)
    passage = generate_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 300),
        *[passage] * 40,
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(150)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(80)]
    texts.append(generate_text(rng, 100))
    for _ in range(60):
        texts.append(replace_random_words(rng, texts[-1], 1))
    # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
    for prefix, sizes in (("a", (24, 21)), ("b", (23, 20))):
        texts += [" ".join(f"{prefix}{n}" for n in range(size)) for size in sizes]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[70],
        rows[-1],
        (None, base_text),
        (2**62, base_text),
        (2**62, passage),
    ]
    groups_df = near_duplicate_groups(
        documents(spread_spark, rows), 0.85, leaf_size=4, block_size=8
    )
    assert_rows(groups_df, brute_force_duplicate_groups(rows, 85))


def test_star_shaped_groups_and_shared_boilerplate_scale_linearly(spark, monkeypatch):
    rng = random.Random(22)
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 100)
    # Each near-duplicate matches the base text but few of the other near-duplicates.
    texts = [replace_random_words(rng, base_text, 1) for _ in range(900)] + [base_text]
    texts += [f"{boilerplate} {generate_text(rng, 22)}" for _ in range(1500)]
    texts += [f"{text} again" for text in texts[-200:]]
    original_remaining_cells = group_links._remaining_cells

    def checked_remaining_cells(members):
        cells_df = original_remaining_cells(members)
        assert cells_df.filter("loose + settled > 9").isEmpty()
        return cells_df

    monkeypatch.setattr(group_links, "_remaining_cells", checked_remaining_cells)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), 0.85, block_size=40
    )
    expected = [0] * 901 + [*range(901, 2401), *range(2201, 2401)]
    assert_rows(groups_df.select("doc_id", "component_id"), enumerate(expected))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = documents(spark, [(3, "a b"), (2, "A\tb"), (1, None), (0, None)])
    docs = with_conflicting_columns(docs, "kept", "component_id")
    expected = [(2, "A\tb"), (1, None), (0, None)]
    assert_rows(
        drop_near_duplicates(docs), [(*row, *docs.columns[2:]) for row in expected]
    )


def test_handles_empty_table(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


@pytest.mark.parametrize("miss_chance", [0.2, 0.02])
def test_forest_meets_target_recall_at_threshold(miss_chance):
    forest = Forest.for_recall(0.8, miss_chance, (5,))
    unions = np.random.default_rng(3).integers(2**63, size=(3000, 100), dtype=np.uint64)
    left_sigs, right_sigs = (
        minhash_signatures(list(sets), NUM_PERMUTATIONS)
        for sets in (unions[:, :90], unions[:, 10:])
    )
    shares_path = (forest.paths(left_sigs) == forest.paths(right_sigs)).any(axis=(1, 2))
    sketch_pairs = zip(build_sketches(left_sigs), build_sketches(right_sigs))
    passes_filter = [
        forest.likely_similar(pa.array(pair))[0, 1] for pair in sketch_pairs
    ]
    assert (
        miss_chance / 4 < 1 - (shares_path & passes_filter).mean() < miss_chance * 1.2
    )


def test_connected_components_spanning_multiple_tasks(spread_frame):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    find_root = build_root_lookup(edges)
    nodes = {node for edge in edges for node in edge}
    components_df = connected_components(
        spread_frame("id bigint, root bigint", edges), links_per_task=200
    )
    assert_rows(
        components_df,
        [(node, find_root(node)) for node in nodes if find_root(node) != node],
    )
