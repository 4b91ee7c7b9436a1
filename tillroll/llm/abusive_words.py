"""Learn the abusive word list used by the quality classifier's heuristics from moderation labels.

A word is listed if nearly all moderated texts containing it were flagged and the association is
statistically significant. Exact and near duplicates with the same label count as one text. This
keeps harmless rare words from a heavily duplicated abusive text off the list, even though they
appear only in flagged texts.

Words are alphanumeric runs with A-Z lower-cased, identified by a 64-bit hash.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    log,
    when,
)

from tillroll.llm.arrays import list_array, lengths_to_offsets
from tillroll.llm.batches import numbers, with_text_columns
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.tables import materialise, materialise_with_cleanup
from tillroll.llm.text import NOT_ALPHANUMERIC, Words, build_translation_table
from tillroll.llm.training import sample_by_draw, uniform
from tillroll.operators.joins import lookup_join

EMPTY_WORD_HASHES = np.zeros(0, np.int64)

_NORMALISATION_TABLE = build_translation_table(NOT_ALPHANUMERIC)

# A copy with every sixth word replaced still contains most of the original's rare words, so the
# similarity threshold is lower here than for deduplication. Shallow trees suit a low threshold.
_NEAR_DEDUP_OPTIONS = {
    "threshold": 0.5,
    "shingle_words": 2,
    "miss_chance": 1e-3,
    "depths": (3,),
}


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    min_precision: float = 0.9,
) -> np.ndarray:
    """Return the sorted hashes of words that predict the ``toxic`` column of ``labels``.

    Trains on the full texts of at most ``sample_size`` labelled ids. A word is listed only if the
    flagged fraction of texts containing it is at least ``min_precision``, counting duplicates once.
    Labels with nulls or no matching document are ignored; an id is flagged if any of its labels
    is toxic. The result is empty unless there are both flagged and unflagged texts.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(bool_or("toxic").alias("flagged"))
    sample = sample_by_draw(
        doc_labels, uniform("doc_id") * doc_labels.count() / sample_size, sample_size
    )
    moderated = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    (word_hashes,) = numbers(
        materialise_with_cleanup(
            _select_abusive_words, moderated, min_precision
        ).toArrow(),
        "word",
    )
    return np.sort(word_hashes)


def count_listed_words(texts: pa.Array, word_hashes: np.ndarray) -> np.ndarray:
    """Count the words in each non-null text whose hash is in the sorted ``word_hashes``."""
    return np.bincount(find_listed_words(texts, word_hashes)[0], minlength=len(texts))


def find_listed_words(
    texts: pa.Array, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and in-text word position of each listed word occurrence, in order."""
    if not len(word_hashes):
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    words = Words.split(texts, _NORMALISATION_TABLE)
    hashes = words.hashes.view(np.int64)
    matches = np.flatnonzero(
        word_hashes.take(word_hashes.searchsorted(hashes), mode="clip") == hashes
    )
    text_indices = words.offsets.searchsorted(matches, side="right") - 1
    return text_indices, matches - words.offsets[text_indices]


def _select_abusive_words(moderated: DataFrame, min_precision: float) -> DataFrame:
    moderated = materialise(moderated)
    groups = near_duplicate_groups(moderated, **_NEAR_DEDUP_OPTIONS).select(
        "doc_id", "component_id"
    )
    grouped = moderated.join(broadcast(groups.distinct()), "doc_id")
    tokenized = with_text_columns(
        grouped, "words array<bigint>", _distinct_word_hashes, keep_text=False
    )
    component_words = tokenized.select(
        "component_id", "flagged", explode("words").alias("word")
    ).distinct()
    counts = component_words.groupBy("word").agg(
        count_if("flagged").alias("hits"), count("*").alias("n")
    )
    return _find_candidate_words(materialise(counts), min_precision).select("word")


def _find_candidate_words(counts: DataFrame, min_precision: float) -> DataFrame:
    """Keep high-precision words whose likelihood ratio against chance exceeds the vocabulary size."""
    vocab_size, total_hits, total_count = counts.agg(
        count("*"), F.sum("hits"), F.sum("n")
    ).first()
    hits = col("hits")
    misses = col("n") - col("hits")
    precision = col("precision")
    scored = counts.withColumn("precision", hits / col("n"))
    if not total_hits or total_hits == total_count:
        return scored.limit(0)
    base_rate = total_hits / total_count
    miss_term = when(
        misses > 0, misses * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = hits * log(precision / base_rate) + miss_term
    return scored.filter(
        (precision >= max(min_precision, base_rate))
        & (log_likelihood_ratio > math.log(vocab_size))
    )


def _distinct_word_hashes(texts: pa.Array) -> list[pa.Array]:
    words = Words.split(texts, _NORMALISATION_TABLE)
    hash_sets = [
        np.unique(words.hashes[start:end])
        for start, end in pairwise(words.offsets.tolist())
    ]
    return [
        list_array(
            lengths_to_offsets(list(map(len, hash_sets))),
            np.concatenate(hash_sets).view(np.int64),
        )
    ]
