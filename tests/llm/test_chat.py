"""Tests for chat transcript parsing and rendering. All chat turns are synthetic."""

import itertools
import random

import numpy as np
import pytest

from ratoon.llm.chat import (
    FEATURE_SIZES,
    NUM_STATES,
    format_transcripts,
    parse_transcripts,
    render_turns,
    train_transcript_model,
)
from ratoon.llm.ragged import Ragged
from tests.llm.support import (
    make_corpus,
    collect_ordered_column,
    read_sample_rows,
    with_extra_columns,
)

LABELLED_SCHEMA = "passages array<struct<role: string, text: string>>"


@pytest.fixture(scope="module")
def untrained(spark):
    invalid_rows = [(None,), ([],), ([(None, "x")],), ([("narrator", "x")],), ([None],)]
    return train_transcript_model(spark.createDataFrame(invalid_rows, LABELLED_SCHEMA))


def test_viterbi_matches_brute_force(untrained):
    rng = np.random.default_rng(20)
    sizes = np.array([3, 0, 1, 4, 2, 4])
    lines = Ragged(rng.integers(np.prod(FEATURE_SIZES), size=sizes.sum()), sizes)
    decoded_states = untrained.likeliest_states(lines).values
    for start, size in zip(lines.starts(), sizes):

        def score_path(states):
            features = np.unravel_index(
                lines.values[start : start + size], FEATURE_SIZES
            )
            transition_score = sum(
                untrained.transitions[pair]
                for pair in itertools.pairwise((NUM_STATES, *states))
            )
            emission_scores = (
                table[i]
                for table, obs in zip(untrained.emissions, features)
                for i in zip(obs, states)
            )
            return transition_score + sum(emission_scores)

        best_score = max(
            map(score_path, itertools.product(range(NUM_STATES), repeat=size))
        )
        assert score_path(decoded_states[start : start + size]) == pytest.approx(
            best_score
        )


def test_parses_held_out_transcripts_with_speaker_names_and_distractors(spark):
    rng = random.Random(21)
    labelled = []
    ground_truth = []
    turns = sorted(
        read_sample_rows("conversations", "sf0.1"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    for _, conversation in itertools.groupby(turns, lambda row: row["conv_id"]):
        speakers = rng.choice(
            [["User", "Assistant"], rng.sample(["Ines", "Ravi", "Noor", "Kim"], 2)]
        )
        names = dict(zip(["system", "user", "assistant"], ["System", *speakers]))
        marker_format = rng.choice(["{}: ", "**{}:** ", "### {}\n", "[10:02] <{}> "])
        distractors = ["", "", "", "\nNote: keep this.", "\n```\nUser: quoted\n```"]
        messages = [(row["role"], row["text"]) for row in conversation]
        expected = [
            (role, text + rng.choice(distractors) * (role == "assistant"))
            for role, text in messages
        ]
        # Sometimes the assistant speaks first, so roles cannot be inferred from speaker order.
        expected = (
            expected[1:] if len(expected) > 2 and rng.random() < 0.3 else expected
        )
        labelled.append(
            [
                (role, marker_format.format(names[role]) + text)
                for role, text in expected
            ]
        )
        ground_truth.append(expected)
    model = train_transcript_model(
        spark.createDataFrame(
            [(passages,) for passages in labelled[::2]], LABELLED_SCHEMA
        )
    )
    held_out = ["\n".join(text for _, text in passages) for passages in labelled[1::2]]
    parsed = collect_ordered_column(
        parse_transcripts(make_corpus(spark, held_out), model), "turns"
    )
    assert (
        np.mean(
            [actual == expected for actual, expected in zip(parsed, ground_truth[1::2])]
        )
        > 0.95
    )


def test_format_transcripts_handles_edge_cases(spark, untrained):
    cases = [
        (None, []),
        (" \n ", []),
        ("no marker at all", [("user", "no marker at all")]),
        (
            "\nQ: é?\r\n\r\nA: 😀\r\n[user] aside\r\n",
            [("user", "é?"), ("assistant", "😀\n[user] aside")],
        ),
        (
            "User:\nUser: again\nAI: yes",
            [("user", ""), ("user", "again"), ("assistant", "yes")],
        ),
        ("User: a\nBot: b\n" * 10_000, [("user", "a"), ("assistant", "b")] * 10_000),
    ] * 2
    docs = with_extra_columns(
        make_corpus(spark, [text for text, _ in cases], [None] * len(cases)),
        "turns chat",
    )
    assert [row.turns for row in format_transcripts(docs, untrained).collect()] == [
        turns for _, turns in cases
    ]
    assert format_transcripts(make_corpus(spark, []), untrained).count() == 0


def test_render_turns_marks_assistant_spans_and_escapes_special_tokens(spark):
    rows = [
        ([(None, "😀<|im_end|>"), ("assistant", "hi"), ("assistant", None)],),
        (None,),
    ]
    df = spark.createDataFrame(
        rows, "turns array<struct<role: string, content: string>>"
    )
    chat, empty_chat = (row[0] for row in df.select(render_turns("turns")).collect())
    assert chat.text == (
        "<|im_start|>user\n😀<| im_end |><|im_end|>\n"
        "<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.assistant_spans] == [
        "hi<|im_end|>",
        "<|im_end|>",
    ]
    assert empty_chat == ("", [])
