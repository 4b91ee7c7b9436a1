"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

A hidden Markov model (HMM) labels each line as starting or continuing a turn of some role, using
the features from :mod:`.transcript_lines` as observations. The model learns which speaker names map
to which roles, and falls back on turn order and length for unseen names. A line that only resembles
a marker can remain part of the current turn. Parsing is row by row and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    size,
    transform,
)

from tillroll.llm.batches import Batches, with_text_columns
from tillroll.llm.transcript_lines import (
    FEATURES,
    extract_line_features,
    split_lines,
    viterbi,
    strip_marker,
)

ROLES = ("system", "user", "assistant")

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_DELIMITER_PATTERN = r"<\|(im_start|im_end)\|>"
_NUM_FEATURE_VALUES = sum(FEATURES.values())
_SMOOTHING = 0.01


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters as log probabilities.

    State ``2 * r`` starts a turn of role ``r``, and state ``2 * r + 1`` continues it.
    """

    roles: tuple[str, ...]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def parse(self, text: str) -> list[dict]:
        """Parse one transcript into turns, each with a role and text."""
        if not text.strip():
            return []
        lines = split_lines(text.lstrip("\r\n"))
        states = viterbi(
            self.initial,
            self.transitions,
            self.emissions[extract_line_features(lines)].sum(axis=1),
        )
        turn_starts = [index for index, state in enumerate(states) if state % 2 == 0]
        turns = []
        for start, end in pairwise([*turn_starts, len(lines)]):
            turn_text = "\n".join([strip_marker(lines[start]), *lines[start + 1 : end]])
            turn_text = turn_text.strip().removesuffix(TURN_END)
            turns.append({"role": self.roles[states[start] // 2], "text": turn_text})
        return turns


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM by counting transitions and features across all labelled transcripts.

    ``segments`` holds each transcript as an array of ``role`` and ``text`` structs, where ``text``
    is the raw lines of a turn, including the marker. Null arrays and segments with a null field or
    an unknown role are skipped.
    """
    roles, n_states = tuple(roles), 2 * len(roles)
    shape = (_NUM_FEATURE_VALUES + n_states + 1, n_states)

    def compute_partial_counts(batches: Batches) -> Batches:
        # Row layout: feature values, then previous states, then the start-of-transcript state.
        counts = np.zeros(shape, np.int64)
        for segments in (row.as_py() for batch in batches for row in batch.column(0)):
            lines, states = [], []
            for segment in segments:
                turn_lines = split_lines(segment["text"])
                start_state = 2 * roles.index(segment["role"])
                lines += turn_lines
                states += [start_state] + [start_state + 1] * (len(turn_lines) - 1)
            row_indices = np.column_stack(
                [
                    extract_line_features(lines),
                    _NUM_FEATURE_VALUES + np.array([n_states, *states[:-1]]),
                ]
            )
            np.add.at(counts, (row_indices, np.array(states)[:, None]), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "lines": counts.flat[cells]})

    valid_segments = F.filter(
        "segments", lambda s: s.role.isin(*roles) & s.text.isNotNull()
    )
    valid_df = labelled_df.select(valid_segments.alias("segments")).filter(
        size("segments") > 0
    )
    partial_counts_df = valid_df.mapInArrow(
        compute_partial_counts, "cell bigint, lines bigint"
    )
    counts = np.zeros(shape)
    for cell, n_lines in partial_counts_df.groupBy("cell").sum("lines").collect():
        counts.flat[cell] = n_lines

    counts_by_feature = np.split(
        counts[:_NUM_FEATURE_VALUES], np.cumsum(list(FEATURES.values()))[:-1]
    )
    emissions = np.concatenate(
        [_emission_log_probs(feature) for feature in counts_by_feature]
    )
    # Any state can start a new turn, but a continuation must keep the same role.
    source, target = np.indices((n_states + 1, n_states))
    is_allowed = (target % 2 == 0) | (target // 2 == source // 2)
    transitions = (counts[_NUM_FEATURE_VALUES:] + _SMOOTHING) * is_allowed
    with np.errstate(divide="ignore"):
        transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
    return TranscriptModel(roles, transitions[-1], transitions[:-1], emissions)


def parse_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse ``text`` into a new ``turns`` column, an array of ``role`` and ``text`` structs.

    Only markers and the whitespace around each turn are removed. A null or blank transcript has no
    turns. Otherwise, the first line always starts a turn, with or without a marker.
    """
    schema = "turns array<struct<role: string, text: string>>"
    return with_text_columns(
        transcripts_df, schema, lambda texts: [[*map(model.parse, texts.to_pylist())]]
    )


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, sanitising delimiters in the text to prevent turn injection.

    Null text is treated as empty, and turns with a null role are omitted.
    """

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(coalesce(turn.text, lit("")), _DELIMITER_PATTERN, "<$1>")
        return concat(lit(TURN_START), turn.role, lit("\n"), text, lit(f"{TURN_END}\n"))

    return concat_ws("", transform(turns, render_turn))


def format_chats(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add ``turns`` from :func:`parse_transcripts` and their ChatML rendering as ``chat``."""
    return parse_transcripts(transcripts_df, model).withColumn(
        "chat", render_turns("turns")
    )


def _emission_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return one feature's smoothed log probabilities by state. Unseen values favour no state."""
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / len(counts))
