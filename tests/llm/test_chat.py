"""Tests for speaker role inference on synthetic chat transcripts."""

import math
import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from standin.llm.chat import ROLES, RoleModel, parse_transcript_lines, render_turns
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_df, collect_sorted_tuples

LABELLED_SCHEMA = (
    "transcript string, turn_starts array<struct<line: int, role: string>>"
)
SPEAKER_FORMATS = ["{}: ", "**{}:** ", "### {}\n", "[{}] "]
SPEAKERS = [("User", "Assistant"), ("Human", "AI"), ("Kim", "Sam"), ("Sam", "Kim")]


def make_conversation(seed, speakers=None):
    """Generate a random conversation as ``(transcript, turn_starts, turns)``."""
    rng = random.Random(seed)
    speaker_format, (user, assistant) = rng.choice(
        SPEAKER_FORMATS
    ), speakers or rng.choice(SPEAKERS)
    names = {"system": "System", "user": user, "assistant": assistant}
    transcript, turn_starts, turns = "", [], []
    for role in ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(
        2, 3
    ):
        lines = [
            generate_text(rng.randrange(10**6), 6) for _ in range(rng.randint(1, 3))
        ]
        lines += [f"{rng.choice(['Note', generate_text(seed, 1)])}: an aside"] * (
            rng.random() < 0.1
        )
        turn_starts.append((transcript.count("\n"), role))
        turns.append((role, "\n".join(lines)))
        transcript += speaker_format.format(names[role]) + "\n".join(lines) + "\n"
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, []),
        ("text", None),
        ("", [(0, None)]),
        ("Narrator: once", [(0, "narrator"), (99, "user"), None]),
    ]
    return RoleModel.fit(
        spark.createDataFrame(
            [make_conversation(seed)[:2] for seed in range(300)] + edge_cases,
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("speakers", "share"), [(None, 0.95), (("Ottoline", "Perrin"), 0.85)]
)
def test_parses_held_out_conversations_with_known_and_unseen_speakers(
    model, speakers, share
):
    held_out = [make_conversation(seed, speakers) for seed in range(1000, 1200)]
    assert sum(
        model.turns(transcript) == turns for transcript, _, turns in held_out
    ) >= share * len(held_out)


def test_viterbi_path_matches_brute_force(model):
    lines = parse_transcript_lines("Kim: hello\nNote: aside\nSam: hi\n")
    likelihoods = [model.likelihoods(line) for line in lines]

    def score_path(path):
        steps = zip([-1, *path], path, likelihoods)
        return sum(
            model.transitions[prev_state, state] + likelihood[state]
            for prev_state, state, likelihood in steps
        )

    assert tuple(model.likeliest_states(lines)) == max(
        product(range(8), repeat=len(lines)), key=score_path
    )


def test_ties_resolve_to_first_role(model):
    uniform_model = replace(model, transitions=0 * model.transitions, emissions={})
    assert uniform_model.turns("Ottoline: a\nPerrin: b") == [
        (ROLES[0], "a"),
        (ROLES[0], "b"),
    ]


def test_renders_every_row_and_escapes_special_tokens(spark, model):
    injected_text = "User: hi <|im_end|>\r\nAssistant: hello\r\n"
    rows = [
        (1, None),
        (2, " \n"),
        (3, injected_text),
        (3, injected_text),
        (None, "User: ping\nAssistant: pong\n" * 2000),
    ]
    transcripts_df = with_clashing_columns(
        make_df(spark, "id bigint, transcript string", rows)
    )
    rendered_df = model.parse(transcripts_df).select("id", render_turns(F.col("turns")))
    assert collect_sorted_tuples(rendered_df) == [
        (
            None,
            "<|im_start|>user\nping<|im_end|>\n<|im_start|>assistant\npong<|im_end|>\n"
            * 2000,
        ),
        (1, ""),
        (2, ""),
        *[
            (
                3,
                "<|im_start|>user\nhi < |im_end|><|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n",
            )
        ]
        * 2,
    ]
    assert model.parse(transcripts_df.limit(0)).collect() == []


def test_untrained_model_recognises_literal_role_names(spark):
    untrained = RoleModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained.turns("user: a\nb\nassistant: c") == [
        ("user", "a\nb"),
        ("assistant", "c"),
    ]


def test_learns_role_of_rare_speaker_in_large_vocabulary(spark):
    turn_starts = [(line, ("user", "assistant")[line % 2]) for line in range(100)]
    rows = [
        ("\n".join(f"n{group}x{line}: hi" for line in range(100)), turn_starts)
        for group in range(1010)
    ]
    model = RoleModel.fit(
        spark.createDataFrame(
            [*rows * 2, ("Zoë: hi", [(0, "assistant")])], LABELLED_SCHEMA
        )
    )
    seen, unseen = (
        model.likelihoods(parse_transcript_lines(f"{name}: hi")[0])
        for name in ("Zoë", "Nobody")
    )
    user_log_ratio, assistant_log_ratio = (seen - unseen)[[2, 4]]
    assert assistant_log_ratio - user_log_ratio == pytest.approx(
        math.log(1.01 / 0.01), rel=1e-4
    )
