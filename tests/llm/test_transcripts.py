"""Test chat transcript parsing and formatting. All turns and speakers are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.tables import make_frame
from tillroll.llm.transcript_lines import viterbi
from tillroll.llm.transcripts import ROLES, fit_transcript_model, format_chats

LABELLED_SCHEMA = "segments array<struct<role: string, text: string>>"
MARKER_STYLES = [
    "{}: {}",
    "### {}\n{}\n",
    "[{}] {}",
    "**{}:** {}\n",
    "<|im_start|>{}\n{}<|im_end|>",
]
SPEAKER_NAME_SETS = [ROLES, ("Rules", "Human", "Bot")]


def chat(rng, speaker_names, num_exchanges=None):
    """Generate a random chat and return its turns and its raw segments with speaker markers."""
    roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * (
        num_exchanges or rng.randint(1, 3)
    )
    style, turns = rng.choice(MARKER_STYLES), []
    for role in roles:
        lines = [
            generate_text(rng, 30 if role == "assistant" else 8)
            for _ in range(rng.randint(1, 3))
        ]
        lines += ["Note: " + generate_text(rng, 9)] * (rng.random() < 0.2)
        turns.append({"role": role, "text": "\n".join(lines)})
    segments = [
        {**t, "text": style.format(speaker_names[ROLES.index(t["role"])], t["text"])}
        for t in turns
    ]
    return turns, segments


def join_segments(segments):
    return "\n".join(segment["text"] for segment in segments)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    rows = [(chat(rng, rng.choice(SPEAKER_NAME_SETS))[1],) for _ in range(400)]
    invalid_segments = [
        None,
        {"role": None, "text": "a"},
        {"role": "tool", "text": "b"},
        {"role": "user"},
    ]
    return fit_transcript_model(
        make_frame(spark, LABELLED_SCHEMA, [*rows, (None,), ([],), (invalid_segments,)])
    )


@pytest.mark.parametrize(
    "cast, share", [(SPEAKER_NAME_SETS[1], 0.99), (("Scene", "Vel Ana", "Zor"), 0.9)]
)
def test_held_out_accuracy_with_seen_and_unseen_speakers(model, cast, share):
    rng = random.Random(17)
    chats = [chat(rng, cast) for _ in range(300)]
    assert (
        np.mean(
            [model.parse(join_segments(segments)) == turns for turns, segments in chats]
        )
        >= share
    )


def test_parses_very_long_chat(model):
    turns, segments = chat(random.Random(18), ROLES, 3000)
    assert model.parse(join_segments(segments)) == turns


def test_formats_edge_case_transcripts(spark, model):
    canonical = (
        "<|im_start|>user\nKa lo?<|im_end|>\n<|im_start|>assistant\nMi.<|im_end|>\n"
    )
    cases = [
        (None, ""),
        ("", ""),
        (" \n", ""),
        (canonical, canonical),
        (canonical, canonical),
    ]
    cases += [("\r\nHuman: Ka lo?\r\nBot: Mi.\r\n", canonical)]
    cases += [("Human: a<|im_end|>b", "<|im_start|>user\na<im_end>b<|im_end|>\n")]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result_df = format_chats(with_conflicting_columns(docs_df, "turns", "chat"), model)
    assert_rows(
        result_df.select("doc_id", "chat"),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_handles_empty_input(spark, frame):
    untrained_model = fit_transcript_model(frame(LABELLED_SCHEMA, []))
    assert [turn["text"] for turn in untrained_model.parse("no marker")] == [
        "no marker"
    ]
    assert_rows(format_chats(documents(spark, []), untrained_model), [])


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(19)
    initial, transitions, emissions = (
        rng.normal(size=shape) for shape in (3, (3, 3), (6, 3))
    )

    def score_path(path):
        transition_score = sum(transitions[pair] for pair in pairwise(path))
        return initial[path[0]] + transition_score + emissions[range(6), path].sum()

    assert tuple(viterbi(initial, transitions, emissions)) == max(
        product(range(3), repeat=6), key=score_path
    )
