"""Tests for chat deduplication and formatting. All turns defined here are synthetic."""

import random
from collections import defaultdict

from arpent.llm import chat, queries
from tests.llm.helpers import get_executed_plan, assert_rows_equal

BRACKET_TEMPLATE = chat.ChatTemplate("[", "]", ";")


def log(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, position string, `order` string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def find_maximal_conversation_ids(conversations):
    """Return each distinct conversation that is not a prefix of a longer one, keyed by its minimum id."""
    prefixes = {
        turns[:length]
        for turns in conversations.values()
        for length in range(len(turns))
    }
    min_id_by_turns = {
        turns: conv_id for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    return {
        conv_id: turns
        for turns, conv_id in min_id_by_turns.items()
        if turns not in prefixes
    }


def test_removes_prefix_and_duplicate_conversations(spark, many_partitions):
    rng = random.Random(0)
    chats = {
        conv_id: tuple(
            (("user", "assistant")[turn % 2], rng.choice("ab"))
            for turn in range(rng.randint(1, 6))
        )
        for conv_id in range(150)
    }
    rows = [
        (conv_id, conv_id + 3 * turn, *message)
        for conv_id, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    expected = [
        (conv_id, len(turns), list(chats.values()).count(turns))
        for conv_id, turns in find_maximal_conversation_ids(chats).items()
    ]
    assert_rows_equal(
        chat.deduplicate_conversations(log(spark, rng.sample(rows, len(rows)))),
        expected,
    )


def test_edge_case_turns_are_ordered_and_loss_spans_cover_assistant_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "assistant", "é😀"),
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
    ]
    rows += [
        (1, 5, None, None),
        (None, 0, "user", "stray"),
        (2, 0, "user", "x" * 1_000_000),
    ]
    short_chat, long_chat = sorted(
        chat.format_conversations(log(spark, rows), BRACKET_TEMPLATE).collect()
    )
    assert short_chat[:5] == (
        1,
        0,
        4,
        1,
        "[user]hi;[assistant]é😀;[unknown];[user]last;",
    )
    assert [short_chat.text[start:end] for start, end in short_chat.loss_spans] == [
        "é😀;"
    ]
    assert (len(long_chat.text), long_chat.loss_spans) == (1_000_007, [])


def test_long_conversation_is_rendered_in_parts(spark, many_partitions):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, n_turns in ((1, 240), (2, 250))
        for turn in range(n_turns)
    ]
    parts = sorted(
        chat.format_conversations(
            log(spark, rows), BRACKET_TEMPLATE, turns_per_part=100
        ).collect()
    )
    assert [part[:3] for part in parts] == [(2, 0, 250), (2, 1, 250), (2, 2, 250)]
    assert "".join(part.text for part in parts) == "".join(
        f"[user]{turn};" for turn in range(250)
    )


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(log(spark, [])).collect() == []


def test_sample_conversations_are_rendered_without_python_udfs(spark, corpus):
    chats = defaultdict(tuple)
    for conv_id, role, text in corpus.sql(
        "SELECT conv_id, role, text FROM conversations ORDER BY conv_id, turn"
    ):
        chats[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    rendered_df = queries.formatted_chats(spark, corpus.folder)
    assert not any(
        name in get_executed_plan(rendered_df) for name in ("Python", "Arrow", "Pandas")
    )
    expected = [
        (conv_id, "".join(turns))
        for conv_id, turns in find_maximal_conversation_ids(chats).items()
    ]
    assert_rows_equal(rendered_df.select("conv_id", "text"), expected)
