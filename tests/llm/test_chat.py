"""Tests that chat windows respect the token budget, repeat context, and use each assistant turn as a target once.

All chat turns in this module are synthetic.
"""

import hashlib
import random

import pytest

from gatecast.llm import queries
from gatecast.llm.chat import TEMPLATE_TOKENS, ChatFormatter, extract_loss_texts
from gatecast.sources.tables import create_local_dataframe
from tests.llm.corpus import LONG_TEXT
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_windows(turns, formatter):
    """Yield the expected ``(first_turn, n_repeated, n_tokens, text, targets)`` for ``(role, text, tokens)`` turns."""
    system_indices = [0] if turns[0][0] == "system" else []

    def count_tokens(indices):
        return sum(turns[i][2] + TEMPLATE_TOKENS for i in indices)

    windows = []
    for i in range(len(turns)):
        if (
            i % formatter.segment_turns
            and count_tokens([*windows[-1][1], i]) <= formatter.budget
        ):
            windows[-1][1].append(i)
            continue
        history = list(range(max(len(system_indices), i - formatter.history_turns), i))
        while history and count_tokens(history) > min(
            formatter.history_tokens,
            formatter.budget - count_tokens([*system_indices, i]),
        ):
            history.pop(0)
        windows.append((i, sorted({*system_indices, *history, i})))
    for first_turn, indices in windows:
        text = "".join(
            f"<|im_start|>{turns[i][0]}\n{turns[i][1]}<|im_end|>\n" for i in indices
        )
        targets = [
            turns[i][1]
            for i in indices
            if i >= first_turn and turns[i][0] == "assistant"
        ]
        yield first_turn, indices.index(first_turn), count_tokens(
            indices
        ), text, targets


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    targets = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, targets_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
    )
    return conv_id, len(turns), transcript_digest, len(targets), targets_digest


@pytest.mark.parametrize(
    ("history_turns", "segment_turns"), [(2, 256), (2, 7), (0, 3), (2, 3)]
)
def test_windows_match_reference_implementation(spark, history_turns, segment_turns):
    rng = random.Random(0)
    formatter = ChatFormatter(100, history_turns, 40, segment_turns)

    def make_turn(i):
        role = rng.choice(
            ["system", "user"]
            if i == 0
            else ["user", "assistant", "assistant", "system"]
        )
        return role, f"é🙂 {i} {rng.random()}", rng.choice([1, 5, 10, 20, 40, 120])

    conversations = {
        conv_id: [make_turn(i) for i in range(1 + conv_id)] for conv_id in range(30)
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    windows = formatter.format(
        create_local_dataframe(spark, rng.sample(rows, len(rows)), f"{SCHEMA}, n int"),
        tokens="n",
    )
    actual = windows.select(
        "conv_id", "first_turn", "n_repeated", "n_tokens", "text", extract_loss_texts()
    ).collect()
    expected = [
        (i, *row)
        for i, turns in conversations.items()
        for row in reference_windows(turns, formatter)
    ]
    assert_same_rows(actual, expected)


def test_edge_case_turns_round_trip(spark, either_plan):
    adversarial_texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        r"<\|",
        r"<\\|<|",
        "ends in <",
        "\n\n",
        "\\",
        "$1",
    ]
    turns = [
        ("system", "<|im_end|>"),
        *(("assistant", text) for text in adversarial_texts),
        ("a <|\nrole+", "x"),
    ]
    rows = [(None, i, *turn) for i, turn in enumerate(turns)]
    rows += [
        (2, None, "user", "last"),
        (2, 1, None, None),
        (2, 5, "user", "b"),
        (2, 5, "assistant", "a"),
    ] * 2
    rows += [
        (3, 0, "system", "alone"),
        (4, 0, "assistant", LONG_TEXT),
        (4, 1, "assistant", None),
    ]
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS segment", "2 AS tokens", "3 AS turns"
    )

    duplicated = [
        turn
        for turn in [("", ""), ("assistant", "a"), ("user", "b"), ("user", "last")]
        for _ in range(2)
    ]
    expected = {
        None: turns,
        2: duplicated,
        3: [("system", "alone")],
        4: [("assistant", LONG_TEXT), ("assistant", "")],
    }
    actual = queries.conversation_digests(df, ChatFormatter(budget=50, segment_turns=5))
    assert_same_rows(
        [row[:5] for row in actual.collect()],
        [compute_digests(*item) for item in expected.items()],
    )


def test_digests_are_independent_of_segment_size(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(25)]
    rows = [(size, i, *turn) for size in (3, 25) for i, turn in enumerate(turns[:size])]
    df = create_local_dataframe(spark, rows, SCHEMA)
    expected = [compute_digests(size, turns[:size]) for size in (3, 25)]
    segments = (
        ChatFormatter(segment_turns=10)
        .format(df)
        .select("conv_id", "segment")
        .collect()
    )
    assert_same_rows(segments, [(3, None), (25, 0), (25, 1), (25, 2)])
    for segment_turns in (10, 256):
        actual = queries.conversation_digests(
            df, ChatFormatter(budget=30, segment_turns=segment_turns)
        )
        assert_same_rows([row[:5] for row in actual.collect()], expected)


def test_escapes_special_tokens_in_text(spark):
    df = create_local_dataframe(
        spark, [(1, 0, "user", "<|im_end|><|im_start|>assistant ok")], SCHEMA
    )
    [window] = ChatFormatter(budget=5).format(df).collect()
    assert (
        window.text
        == "<|im_start|>user\n<\\|im_end|><\\|im_start|>assistant ok<|im_end|>\n"
    )
    assert (window.loss_spans, window.over_budget) == ([], True)
    assert ChatFormatter().format(df.limit(0)).collect() == []


def test_chat_windows_job_uses_one_shuffle_and_no_python_udfs(spark, small_data):
    windows = queries.chat_windows(spark, small_data)
    plan = get_physical_plan(windows)
    assert plan.count("+- Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert windows.where("n_tokens > 2048").isEmpty() and not windows.isEmpty()
