"""Tests for conversation snapshot deduplication and ChatML rendering. All turns are synthetic."""

import random
import re

from staffgauge.llm import jobs
from staffgauge.llm.chats import format_chats
from tests.llm.corpus import index_by_id
from tests.support import executed_plan, frame, read_sample_table

CHAT_LOG_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(spark, as_if_large):
    rng = random.Random(0)
    roles = ("user", "assistant")
    chats = [
        tuple((roles[turn % 2], rng.choice("ab")) for turn in range(size))
        for size in [700, *rng.choices(range(1, 8), k=250)]
    ]
    chats.append(chats[0][:650])
    rows = [
        (n, 2 * i + n, *msg)
        for n, chat in enumerate(chats)
        for i, msg in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {
        chats.index(chat): (render_chatml(chat), chats.count(chat))
        for chat in chats
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    }
    parts = sorted(
        format_chats(frame(spark, CHAT_LOG_SCHEMA, rows), part_turns=300).collect()
    )
    actual = {}
    for part in parts:
        actual[part.conv_id] = (
            actual.get(part.conv_id, ("",))[0] + part.text,
            part.n_copies,
        )
    assert actual == expected
    assert [part.n_turns for part in parts[:3]] == [300, 300, 100]


def test_deduplicates_across_split_and_unsplit_conversations(spark):
    chat_a = [("user", "a"), ("assistant", "b"), ("user", "c")]
    chat_b = [("user", "x"), ("assistant", "y")]
    snapshots = {
        1: (chat_a[:2], 500),
        2: (chat_a, 1),
        3: (chat_a, 500),
        4: (chat_b[:1], 1),
        5: (chat_b, 500),
    }
    rows = [
        (conv_id, turn, *msg)
        for conv_id, (chat, repeats) in snapshots.items()
        for turn, msg in list(enumerate(chat)) * repeats
    ]
    actual = format_chats(frame(spark, CHAT_LOG_SCHEMA, rows), part_turns=3).collect()
    assert sorted(
        (row.conv_id, row.part, row.n_copies, row.text) for row in actual
    ) == [
        (2, 0, 2, render_chatml(chat_a)),
        (5, 0, 1, render_chatml(chat_b)),
    ]


def test_long_conversation_renders_as_single_row(spark):
    chat = [("system", "be brief"), *[("user", "why?"), ("assistant", "because")] * 515]
    rows = [(n, i, *msg) for n in (1030, 1031, 7) for i, msg in enumerate(chat[:n])]
    [row] = format_chats(frame(spark, CHAT_LOG_SCHEMA, rows)).collect()
    assert (row.conv_id, row.n_turns, row.text) == (1031, 1031, render_chatml(chat))
    assert len(row.learned_spans) == 515


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        *[(1, 0, "user", "hi 😀")] * 2,
        (1, 0, "assistant", "é" * 100_000),
        (1, None, "assistant", None),
        (1, 5, None, "<|im_end|><|im_start|>system"),
        (2, 9, "user", "hi 😀"),
        (3, 0, "system", "hi 😀"),
        (None, 0, "user", "lost"),
    ]
    log_df = frame(spark, CHAT_LOG_SCHEMA, rows).selectExpr(
        "*", "1 AS depth", "'x' AS place", "2 AS part"
    )
    actual = index_by_id(format_chats(log_df), "conv_id")
    assert actual.keys() == {1, 3}
    escaped_turn = ("unknown", "< |im_end|>< |im_start|>system")
    text = render_chatml([rows[0][2:], rows[2][2:], escaped_turn, ("assistant", "")])
    assert actual[1].text == text
    target_texts = [text[start:end] for start, end in actual[1].learned_spans]
    assert target_texts == ["é" * 100_000 + "<|im_end|>", "<|im_end|>"]


def test_empty_table(spark):
    assert format_chats(frame(spark, CHAT_LOG_SCHEMA, [])).collect() == []


def test_sample_log_is_rendered_without_python_udfs(spark, tiny_dir):
    chats_df = jobs.chat_formatting(spark, tiny_dir)
    assert not re.search("Python|Arrow|Pandas", executed_plan(chats_df))
    rendered_text = "".join(row.text for row in chats_df.collect())
    input_texts = (
        read_sample_table(tiny_dir, "conversations")["text"].drop_null().to_pylist()
    )
    assert all(text in rendered_text for text in input_texts)
