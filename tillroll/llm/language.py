"""Language identification using the byte-level network in :mod:`.gru`.

The network predicts language probabilities for each byte, which are averaged over the text. Texts
are split into consecutive sequences of the fixed length used in training, so one very long text
parallelises as well as many short ones. Prediction is row-wise and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring, when

from tillroll.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillroll.llm.batches import with_text_columns
from tillroll.llm.gru import PADDING, Network
from tillroll.llm.tables import materialise
from tillroll.llm.text import to_utf8_buffer
from tillroll.llm.training import Adam, collect_sample, uniform
from tillroll.operators.joins import lookup_join

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SEQUENCE_BYTES = 64
_TRAINING_SEQUENCES = 48
_PREDICTION_SEQUENCES = 512
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a row of language probabilities per non-null text, or zeros for an empty text."""
        data, offsets = to_utf8_buffer(texts)
        data = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        sequence_counts = -(-lengths // _SEQUENCE_BYTES)
        text_idx = offsets_to_row_indices(lengths_to_offsets(sequence_counts))
        starts = offsets[text_idx] + _SEQUENCE_BYTES * concat_ranges(0, sequence_counts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _PREDICTION_SEQUENCES):
            batch = slice(batch_start, batch_start + _PREDICTION_SEQUENCES)
            symbols = _extract_padded_sequences(
                data, starts[batch], offsets[text_idx[batch] + 1]
            )
            byte_probs = (
                self.network.probabilities(symbols) * (symbols != PADDING)[:, None]
            )
            np.add.at(sums, text_idx[batch], byte_probs.sum(axis=0).T)
        return sums / np.maximum(lengths, 1)[:, None]


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 4000,
    excerpt_chars: int = 2000,
    n_hidden: int = 8,
    steps: int = 400,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``sample_size`` distinct texts, balanced across languages, and takes up to
    ``excerpt_chars`` characters from a random offset in each. Training is deterministic regardless
    of row order. The default ``n_hidden`` per direction suits a few languages; raise it for many.
    """
    valid_docs = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = materialise(valid_docs.groupBy("lang").count())
    samples_per_lang = max(1, sample_size // max(1, lang_counts.count()))
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = (uniform("text", "lang") * (max_offset + 1)).cast("int") + 1
    excerpts = lookup_join(valid_docs, lang_counts, "lang").select(
        "lang",
        (uniform("text") * col("count") / samples_per_lang).alias("draw"),
        substring("text", start, excerpt_chars).alias("text"),
    )
    sample = collect_sample(excerpts.distinct(), col("draw"), sample_size).sort_by(
        "lang"
    )
    if not len(sample):
        return LanguageModel((), None)
    classes = sample["lang"].combine_chunks().dictionary_encode()
    network = _train(
        sample["text"].combine_chunks(), classes.indices.to_numpy(), n_hidden, steps
    )
    return LanguageModel(tuple(classes.dictionary.to_pylist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each row's most likely language as ``lang_pred`` and its probability as ``score``.

    Only ``text`` is used, and ties are broken by language name. Returns ``und`` and 0 if the text
    is null or contains no letters, or if the model had no training data.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict(texts: pa.Array) -> list:
        probabilities = model.probabilities(texts)
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return [predictions, probabilities.max(axis=1).clip(0, 1)]

    schema = "lang_pred string, score double"
    has_letter = col("text").rlike(_LETTER_PATTERN)
    return with_text_columns(docs, schema, predict, chunk_bytes=1 << 20).withColumns(
        {
            "lang_pred": when(has_letter, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(has_letter, col("score")).otherwise(0.0),
        }
    )


def _train(texts: pa.Array, classes: np.ndarray, n_hidden: int, steps: int) -> Network:
    """Fit a network on class-balanced random subsequences. ``texts`` must be sorted by class."""
    rng = np.random.default_rng(0)
    data, offsets = to_utf8_buffer(texts)
    data = np.frombuffer(data, np.uint8)
    class_offsets = lengths_to_offsets(np.bincount(classes))
    network = Network.random(n_hidden, len(class_offsets) - 1, rng)
    optimiser = Adam(list(network))
    for step in range(steps):
        labels = rng.integers(len(class_offsets) - 1, size=_TRAINING_SEQUENCES)
        text_idx = rng.integers(class_offsets[labels], class_offsets[labels + 1])
        text_starts = offsets[text_idx]
        ends = offsets[text_idx + 1]
        starts = np.maximum(
            text_starts, rng.integers(text_starts, ends) - _SEQUENCE_BYTES // 4
        )
        _, gradients = network.gradients(
            _extract_padded_sequences(data, starts, ends), labels
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return network


def _extract_padded_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(_SEQUENCE_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
