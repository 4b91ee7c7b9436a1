"""Document quality scoring with a weakly supervised classifier that needs no labelled data.

Overlapping heuristics vote on every document, and :mod:`.weak_labels` estimates the accuracy of
each from the vote pattern counts. Its posterior labels then train a linear model on hashed
features, which generalises to texts on which the heuristics abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillroll.llm.abusive_words import EMPTY_WORD_HASHES
from tillroll.llm.arrays import list_array, offsets_to_row_indices, row_sums
from tillroll.llm.batches import with_text_columns
from tillroll.llm.quality_signals import Signals
from tillroll.llm.training import collect_sample, uniform
from tillroll.llm.weak_labels import LabelModel, logistic

_EXAMPLES_SCHEMA = "label double, buckets array<short>, shares array<float>"
_FEATURE_BITS = 12

# Smooth each score with this many typical words, so one outlier word cannot dominate a short text.
_SMOOTHING_WORDS = 2

# Gradient descent with momentum. Features are ratios, so a fixed learning rate suits every corpus.
_STEPS = 150
_RATE = 4.0
_MOMENTUM = 0.95
_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each heuristic, and the classifier trained on their labels."""

    abusive_words: np.ndarray
    accuracies: dict[str, float]
    weights: np.ndarray
    bias: float
    typical_word: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is high quality."""
        signals = Signals(texts, self.abusive_words)
        word_scores = sum(
            self.weights[buckets] for buckets in signals.features(_FEATURE_BITS)
        )
        counts = signals.words.counts
        sums = (
            row_sums(word_scores, signals.words.offsets)
            + _SMOOTHING_WORDS * self.typical_word
        )
        means = sums / (counts + _SMOOTHING_WORDS)
        return np.where(counts > 0, logistic(self.bias + means), 0.0)


def fit_quality_model(
    docs: DataFrame,
    sample_size: int = 4000,
    abusive_words: np.ndarray = EMPTY_WORD_HASHES,
) -> QualityModel:
    """Fit a model on the ``text`` column. Given :mod:`.abusive_words`, abuse counts as low quality.

    Accuracies are estimated from all rows. The classifier is trained on the hashed features of at
    most ``sample_size`` distinct, untruncated texts. With no training data, it predicts 0.5.
    """
    texts = docs.select("text")
    names = list(Signals(pa.array([""])).votes())
    votes = with_text_columns(
        texts,
        ", ".join(f"{name} tinyint" for name in names),
        lambda batch: list(Signals(batch, abusive_words).votes().values()),
        keep_text=False,
    )
    # Each heuristic has at most three possible votes, which bounds the number of patterns.
    patterns = np.array(sorted(votes.groupBy(*names).count().collect())).reshape(
        -1, len(names) + 1
    )
    label_model = LabelModel.fit(patterns[:, :-1], patterns[:, -1])

    def build_examples(batch: pa.Array) -> list:
        signals = Signals(batch, abusive_words)
        labels = label_model.posterior(np.column_stack(list(signals.votes().values())))
        return [labels, *_extract_sparse_features(signals)]

    sample_key = uniform("text") * int(patterns[:, -1].sum()) / sample_size
    non_blank = texts.filter(col("text").rlike(r"\S")).withColumn("draw", sample_key)
    sampled = non_blank.filter(col("draw") < 1).distinct()
    examples = with_text_columns(
        sampled, _EXAMPLES_SCHEMA, build_examples, keep_text=False
    )
    params = _train(collect_sample(examples, col("draw"), sample_size))
    return QualityModel(
        abusive_words, dict(zip(names, label_model.accuracies.tolist())), *params
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1, and a ``kept`` flag for whether it meets the threshold.

    The score is averaged over all words, regardless of length, and identical texts get the same
    score. A null text, or one without words, scores 0.
    """
    scored = with_text_columns(
        docs, "quality double", lambda texts: [model.scores(texts)]
    )
    return scored.withColumn("kept", col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    threshold: float = 0.5,
    abusive_words: np.ndarray = EMPTY_WORD_HASHES,
) -> DataFrame:
    """Fit a model to the documents, and keep those that :func:`score_quality` accepts."""
    packed = docs.select("text", struct("*").alias("row"))
    model = fit_quality_model(docs, abusive_words=abusive_words)
    return score_quality(packed, model, threshold).filter("kept").select("row.*")


def _extract_sparse_features(signals: Signals) -> list[pa.Array]:
    """Return each text's feature buckets, and their counts normalised by its word count."""
    words = signals.words
    keys = [
        words.texts << _FEATURE_BITS | buckets
        for buckets in signals.features(_FEATURE_BITS)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices, buckets = np.divmod(keys, 1 << _FEATURE_BITS)
    offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
    freqs = (counts / words.counts[text_indices]).astype(np.float32)
    return [list_array(offsets, buckets.astype(np.int16)), list_array(offsets, freqs)]


def _train(examples: pa.Table) -> tuple[np.ndarray, float, float]:
    """Fit logistic regression on soft labels. Return the weights, bias and typical word score."""
    params, velocity = np.zeros((2, (1 << _FEATURE_BITS) + 1))
    if not len(examples):
        return params[:-1], 0.0, 0.0
    labels = examples["label"].to_numpy()
    bucket_lists = examples["buckets"].combine_chunks()
    offsets = bucket_lists.offsets.to_numpy()
    buckets = bucket_lists.flatten().to_numpy().astype(np.intp)
    rows = offsets_to_row_indices(offsets)
    freqs = examples["shares"].combine_chunks().flatten().to_numpy()
    for _ in range(_STEPS):
        lookahead = params + _MOMENTUM * velocity
        logits = lookahead[-1] + row_sums(lookahead[buckets] * freqs, offsets)
        errors = (logistic(logits) - labels) / len(labels)
        gradient = (
            np.bincount(buckets, errors[rows] * freqs, len(lookahead))
            + _PENALTY * lookahead
        )
        gradient[-1] = errors.sum()
        velocity = _MOMENTUM * velocity - _RATE * gradient
        params += velocity
    return params[:-1], float(params[-1]), float(np.median(logits) - params[-1])
