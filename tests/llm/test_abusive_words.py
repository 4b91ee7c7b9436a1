"""Tests for learning a blocklist of abusive words and filtering documents with it."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.tables import make_frame
from tillroll.llm.abusive_words import count_listed_words, learn_abusive_words
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.quality_signals import Signals
from tillroll.llm.tables import read_table
from tillroll.llm.text import NOT_ALPHANUMERIC, Words, build_translation_table

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Insults made up for these tests.
INSULTS = ["grobnik", "zwälg", "fluxpat"]


def generate_abusive_text(
    rng: random.Random, insult: str, words: int = 100, times: int = 3
) -> str:
    tokens = generate_text(rng, words).split()
    for _ in range(times):
        tokens.insert(
            rng.randrange(words), rng.choice([insult, f"{insult.capitalize()},"])
        )
    return " ".join(tokens)


def test_drops_held_out_toxic_documents_and_keeps_clean_ones(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    blocklist = learn_abusive_words(
        docs, read_table(spark, data_dir, "labels").filter("doc_id % 3 > 0")
    )
    retained_ids = drop_low_quality(docs, abusive_words=blocklist).select("doc_id")
    retained_ids = {row.doc_id for row in retained_ids.collect()}
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    held_out = [
        (doc_id in retained_ids, good, toxic)
        for doc_id, good, toxic in labels
        if doc_id % 3 == 0
    ]
    assert (
        np.mean([retained for retained, good, toxic in held_out if good and not toxic])
        > 0.99
    )
    assert (
        np.mean([retained for retained, good, toxic in held_out if good and toxic])
        < 0.1
    )
    assert np.mean([retained for retained, good, _ in held_out if not good]) < 0.05


def test_blocklist_excludes_benign_words_from_duplicated_toxic_text(
    spread_spark, spread_frame
):
    rng = random.Random(30)
    benign_words = "quillon marzipex"
    base_text = f"{benign_words} {generate_abusive_text(rng, INSULTS[0], times=6)}"
    toxic_texts = [generate_abusive_text(rng, insult) for insult in INSULTS * 20]
    toxic_texts += [replace_random_words(rng, base_text, 1) for _ in range(100)] + [
        base_text
    ] * 30
    texts = (
        toxic_texts + [generate_text(rng, 100) for _ in range(260)] + EDGE_CASE_TEXTS
    )
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels += [(0, 0), (1, 1), (None, 1), (200, None), (10**9, 1)]
    docs = with_conflicting_columns(
        documents(spread_spark, enumerate(texts)), "flagged", "words"
    )
    blocklist = learn_abusive_words(docs, spread_frame(LABELS_SCHEMA, labels))
    assert len(blocklist) == len(INSULTS)
    assert count_listed_words(
        pa.array([*INSULTS, benign_words, ""]), blocklist
    ).tolist() == [1, 1, 1, 0, 0]


def test_heavily_edited_duplicates_count_as_one_document(spark, frame):
    rng = random.Random(35)
    base_text = generate_abusive_text(rng, INSULTS[0], words=200)
    toxic_texts = [generate_abusive_text(rng, INSULTS[0]) for _ in range(20)]
    toxic_texts += [base_text] + [
        replace_random_words(rng, base_text, 25) for _ in range(30)
    ]
    texts = toxic_texts + [generate_text(rng, 100) for _ in range(200)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    blocklist = learn_abusive_words(
        documents(spark, enumerate(texts)), frame(LABELS_SCHEMA, labels)
    )
    assert (
        len(blocklist) == count_listed_words(pa.array(INSULTS[:1]), blocklist)[0] == 1
    )


def test_blocklist_includes_insults_that_only_cooccur_with_a_more_frequent_one(
    spark, frame
):
    rng = random.Random(33)
    rare_insults = [*INSULTS[1:], ""] * 15
    toxic_texts = [
        f"{generate_abusive_text(rng, INSULTS[0])} {insult}" for insult in rare_insults
    ]
    texts = toxic_texts + [generate_text(rng, 100) for _ in range(200)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    blocklist = learn_abusive_words(
        documents(spark, enumerate(texts)), frame(LABELS_SCHEMA, labels)
    )
    assert len(blocklist) == len(INSULTS)
    assert count_listed_words(pa.array(INSULTS), blocklist).tolist() == [1, 1, 1]


@pytest.mark.parametrize("flags", [[], [0], [1], [None], [1, 0, 0, 0, 0, 0, 0]])
def test_uninformative_labels_produce_empty_blocklist(spark, frame, flags):
    rng = random.Random(31)
    docs = documents(
        spark, [(doc_id, generate_text(rng, 100)) for doc_id in range(210)]
    )
    assert not len(
        learn_abusive_words(docs, frame(LABELS_SCHEMA, list(enumerate(flags * 210))))
    )


def test_quality_stage_drops_abuse_but_allows_isolated_mention(lossy_spark, tmp_path):
    rng = random.Random(32)
    clean = dict(enumerate(generate_text(rng, 100) for _ in range(200)))
    abusive = dict(
        enumerate((generate_abusive_text(rng, insult) for insult in INSULTS * 10), 200)
    )
    labels = [(doc_id, int(doc_id in abusive)) for doc_id in clean | abusive]
    make_frame(lossy_spark, LABELS_SCHEMA, labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    clean[300] = generate_abusive_text(rng, INSULTS[0], words=5000, times=1)
    abusive[301] = generate_abusive_text(rng, INSULTS[1], words=30, times=1)
    abusive[302] = generate_abusive_text(rng, INSULTS[2], words=20_000, times=200)

    docs = documents(lossy_spark, (clean | abusive).items())
    assert_rows(
        corpus_pipeline.filter_quality(lossy_spark, docs, str(tmp_path)), clean.items()
    )
    assert_rows(
        corpus_pipeline.filter_quality(lossy_spark, docs.limit(0), str(tmp_path)), []
    )


def test_drops_long_document_with_one_abusive_paragraph(spark):
    rng = random.Random(34)
    blocklist = np.sort(
        Words.split(
            pa.array(INSULTS), build_translation_table(NOT_ALPHANUMERIC)
        ).hashes.view("i8")
    )

    def make_text_with_insults(*positions: int) -> str:
        words = generate_text(rng, 5000).split()
        return " ".join(
            INSULTS[0] if i in positions else word for i, word in enumerate(words)
        )

    insult_positions = [
        (250, 400, 549),
        (250, 400, 550),
        (4998, 4999),
        (0, 1),
        (4997, 4998, 4999),
    ]
    signals = Signals(
        pa.array(
            [
                "",
                *(make_text_with_insults(*positions) for positions in insult_positions),
            ]
        ),
        blocklist,
    )
    assert signals.is_abusive.tolist() == [False, True, False, False, False, True]

    clean = [generate_text(rng, 100) for _ in range(200)] + [
        make_text_with_insults(0, 2000, 4000)
    ]
    abusive = [generate_abusive_text(rng, insult) for insult in INSULTS * 10]
    paragraph = generate_abusive_text(rng, INSULTS[1], times=40)
    abusive.append(
        f"{generate_text(rng, 10_000)}\n\n{paragraph}\n\n{generate_text(rng, 10_000)}"
    )
    filtered_df = drop_low_quality(
        documents(spark, enumerate(clean + abusive)), abusive_words=blocklist
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean))
    )
