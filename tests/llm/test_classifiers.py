"""Tests for the language and quality classifiers, measuring accuracy on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.gru import PADDING, Network
from tillroll.llm.language import fit_language_model, identify_language
from tillroll.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tillroll.llm.quality_signals import Signals
from tillroll.llm.weak_labels import LabelModel

LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"up": "abc def ghi", "down": "cba fed ihg", "far": "ж 語 ü ab"}


def test_language_accuracy_on_held_out_sample_data(spark, sample_dir):
    true_langs = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_language_identification_uses_full_text_and_handles_edge_cases(spark, frame):
    rng = random.Random(12)
    rows = [
        (lang, generate_text(rng, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    rows += [(None, "unlabelled"), ("digits", "123"), ("none", None)]
    model = fit_language_model(frame(LABELLED_SCHEMA, rows), steps=150)
    assert model.languages == ("down", "far", "up")
    shuffled_model = fit_language_model(
        frame(LABELLED_SCHEMA, rows[::-1]).repartition(5), steps=150
    )
    assert all(map(np.array_equal, model.network, shuffled_model.network))

    mixed_text = generate_text(rng, 10_000, SYLLABLES["up"]) + generate_text(
        rng, 40_000, SYLLABLES["down"]
    )
    cases = [
        (generate_text(rng, 12, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    cases += [
        (mixed_text, "down"),
        ("語", "far"),
        (None, "und"),
        ("", "und"),
        ("12 ½ 🙂!", "und"),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result_df = identify_language(
        with_conflicting_columns(docs, "score", "lang"), model
    )
    expected = [(doc_id, lang, lang == "und") for doc_id, (_, lang) in enumerate(cases)]
    assert_rows(result_df.selectExpr("doc_id", "lang_pred", "score = 0"), expected)
    assert_rows(identify_language(documents(spark, []), model), [])


def test_model_without_training_data_predicts_undetermined(spark, frame):
    model = fit_language_model(frame(LABELLED_SCHEMA, []))
    assert_rows(
        identify_language(documents(spark, [(1, "a")]), model), [(1, "a", "und", 0.0)]
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(13)
    network = Network(*(weights.astype(float) for weights in Network.random(3, 4, rng)))
    symbols = rng.choice([0, 1, 2, PADDING], (9, 5))
    labels = rng.integers(4, size=5)
    _, gradients = network.gradients(symbols, labels)
    for name, gradient in zip(network._fields, gradients):
        step = rng.normal(0, 1e-6, gradient.shape)
        perturbed = [
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        ]
        loss_plus, loss_minus = (net.gradients(symbols, labels)[0] for net in perturbed)
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_quality_predictions_match_sample_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row.kept
        for row in queries.document_quality(spark, sample_dir).collect()
    }
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    assert np.mean([predictions[doc_id] for doc_id, good in labels if good]) > 0.99
    assert np.mean([predictions[doc_id] for doc_id, good in labels if not good]) < 0.05


def test_drops_low_quality_documents_and_preserves_columns(spark):
    rng = random.Random(14)
    clean = [generate_text(rng, rng.randrange(10, 200)) for _ in range(150)] + [
        generate_text(rng, 60_000)
    ]
    # Deliberately corrupted text.
    low_quality = [None, "", " \n"]
    for text in clean[:10]:
        words = text.split()
        low_quality += [
            "!! ".join(words).upper(),
            "### ".join(words),
            f"{words[0]} " * 80,
        ]
        low_quality.append(" | ".join(word for word in words if len(word) > 4))
    clean_rows = [*enumerate(clean), (0, clean[0]), (None, clean[1])]
    docs = documents(spark, [*clean_rows, *enumerate(low_quality, 500)])
    docs = with_conflicting_columns(docs, "quality", "kept")
    assert_rows(
        drop_low_quality(docs), [(*row, *docs.columns[2:]) for row in clean_rows]
    )


@pytest.mark.parametrize("texts", [[], [None], EDGE_CASE_TEXTS])
def test_quality_scores_are_valid_with_minimal_training_data(spark, texts):
    docs = documents(spark, enumerate(texts))
    scores = [
        row.quality for row in score_quality(docs, fit_quality_model(docs)).collect()
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(15)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.3])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_repetition_signal_accuracy_stays_high_when_repetitive_texts_share_a_passage():
    rng = random.Random(21)
    texts = [generate_text(rng, 150) for _ in range(2000)]
    # Deliberately corrupted text.
    texts += ["ka, " * rng.randrange(60, 400) + texts[0] * (i % 2) for i in range(80)]
    votes = Signals(pa.array(texts)).votes()
    patterns = np.unique(
        np.column_stack(list(votes.values())), axis=0, return_counts=True
    )
    assert dict(zip(votes, LabelModel.fit(*patterns).accuracies))["echoes"] > 0.9
