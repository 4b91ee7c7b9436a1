"""Tests for passage deduplication against a brute-force sliding-window search."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.repeats import find_repeats, remove_repeats
from tillroll.llm.spans import remaining_bytes
from tillroll.llm.suffix_sort import sort_suffixes


def brute_force_repeats(rows, window):
    """Return the id, repeated spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                repeat_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results[doc_id, text] = spans, bytes(
            b for b, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
    return [(row[0], *results[row]) for row in rows]


def assert_matches_brute_force(spark, rows, window, **options):
    repeats_df = find_repeats(documents(spark, rows), window, **options)
    result_df = repeats_df.select(
        "doc_id", "repeats", remaining_bytes("text", "repeats")
    )
    assert_rows(result_df, brute_force_repeats(rows, window))


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    reference_rows = brute_force_repeats(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 100
    )
    expected = []
    for doc_id, spans, remaining in reference_rows:
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + num_removed, num_removed, len(spans), digest)
        )
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("group_size", [4096, 3])
def test_edge_cases_with_and_without_group_splitting(spread_spark, group_size):
    rng = random.Random(5)
    passage = generate_text(rng, 60, "é ü 日 ka lo")
    long_text = generate_text(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "ab" * 4000,
        "é" * 70,
        long_text,
    ]
    texts += [
        replace_random_words(rng, long_text[60_000:70_000], 80),
        long_text[:99],
        long_text[200:300],
        long_text[-100:],
    ]
    texts += [long_text[400:450], long_text[450:500], "c" * 80_000, passage * 3]
    texts += [
        generate_text(rng, rng.randrange(9)) + passage + generate_text(rng, 9)
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    unique_text_row = (300, generate_text(rng, 50))
    rows += [rows[-1], unique_text_row, unique_text_row, (None, passage)]
    assert_matches_brute_force(spread_spark, rows, 100, group_size=group_size)


@pytest.mark.parametrize("window, group_size", [(8, 4096), (14, 4096), (30, 5)])
def test_matches_brute_force_on_binary_alphabet(spark, window, group_size):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [6, 1], k=rng.randrange(120))) for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, group_size=group_size
    )


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(frame):
    # In UTF-8, "é" and "©" share their last byte, and "ü" and "ö" share their first byte.
    texts = ["1é-shared-ü1", "2©-shared-ö2", "-shared-", None, ""]
    rows = [(doc_id, text, 12) for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        frame("doc_id int, text string, n_chars int", rows), "repeats"
    )
    expected = [rows[0], (1, "22", 2), *rows[3:]]
    assert_rows(
        remove_repeats(docs, 8), [(*row, *docs.columns[3:]) for row in expected]
    )


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [], 100)


def test_suffix_sort_detects_hash_collision_and_retries():
    suffixes = np.random.default_rng(6).integers(1, 3, (300, 12)).astype(np.uint16)
    offsets = np.array([0, 1, 8, 300])
    # With hash base 1, all permutations of a prefix collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(suffixes, offsets, [1])
    order, lcp_lengths = sort_suffixes(suffixes, offsets, [1, 1_000_003])
    for start, end in pairwise(offsets):
        rows = suffixes[order[start:end]].tolist()
        assert rows == sorted(suffixes[start:end].tolist())
        expected_lengths = [
            max(n for n in range(13) if a[:n] == b[:n]) for a, b in pairwise(rows)
        ]
        assert lcp_lengths[start:end].tolist() == [-1, *expected_lengths]
