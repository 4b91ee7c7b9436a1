"""Tests for benchmark decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import decontaminate, find_contamination
from tillroll.llm.text import Words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words, hit_positions, hit_ids = split_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions |= set(range(start, start + size))
                    hit_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            str(i) for i in hit_ids if i is not None
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 250])
def test_edge_cases_with_single_or_multiple_broadcasts(spark, frame, broadcast_bytes):
    rng = random.Random(1)
    long_text = generate_text(rng, 40)
    short_text = generate_text(rng, 10)
    null_id_text = generate_text(rng, 12)
    items = [
        (2, long_text),
        (10, long_text),
        (10, long_text),
        (3, short_text),
        (4, "Two, words"),
        (None, null_id_text),
    ]
    items += [(5, None), (6, "?!"), (7, "日本語の文"), (8, "words " + short_text)]
    halves = " ".join(short_text.split()[:5]), " ".join(short_text.split()[5:])
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        long_text.upper(),
        null_id_text,
        f"two-WORDS {short_text} two words two",
        "two",
    ]
    texts += [f"{generate_text(rng, 60_000)} {' '.join(long_text.split()[7:22])} end"]
    texts += [long_text.replace(" ", "\n- ")]
    rows = [*enumerate(texts), (None, long_text), (12, texts[12])]
    result_df = find_contamination(
        documents(spark, rows, 1), frame(BENCHMARK_SCHEMA, items), 10, broadcast_bytes
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "hit_items"),
        brute_force_contamination(rows, items),
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    reference_rows = brute_force_contamination(
        docs, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda w: np.zeros(len(w.starts), np.uint64))
    )
    window_index = decontamination._build_window_index(
        pa.table({"item_id": ["1"], "text": ["b c"]}), 2
    )
    words = Words.split(pa.array(["a b c d"]), bytes(range(256)))
    assert list(decontamination._find_window_matches(window_index, words)) == [
        (1, 2, {"1"})
    ]


def test_removes_documents_or_spans_and_preserves_other_columns(frame):
    rows = [(1, "é: Red fox! ü", 13), (2, "red hen", 99), (3, None, None)]
    docs = with_conflicting_columns(
        frame("doc_id int, text string, n_chars bigint", rows), "n_hit"
    )
    extra_values = tuple(docs.columns[3:])
    benchmark_df = frame(BENCHMARK_SCHEMA, [(1, "red fox")])
    clean_rows = [row + extra_values for row in rows[1:]]
    assert_rows(decontaminate(docs, benchmark_df), clean_rows)
    assert_rows(
        decontaminate(docs, benchmark_df, "spans"),
        [(1, "é: ! ü", 6, *extra_values), *clean_rows],
    )
    assert decontaminate(docs, benchmark_df, "spans").dtypes == docs.dtypes


def test_handles_empty_tables(spark, frame):
    assert_rows(
        find_contamination(documents(spark, []), frame(BENCHMARK_SCHEMA, [(1, "a")])),
        [],
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), frame(BENCHMARK_SCHEMA, [])
    )
    assert_rows(result_df, [(1, "a b", 2, 0, [], [])])
