"""Tests for conversation snapshot deduplication and chat formatting. All data is synthetic."""

import random
import re

from pyspark.sql import functions as F

from kerfline.llm.chat import ChatTemplate, format_chats
from tests.comparison import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(opening="", separator=":", closing=";")


def test_drops_duplicate_and_prefix_conversations(spark, many_chunks):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    conversations = [
        tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(200)
    ]
    rows = [
        (conv_id, position * 1000 ** (conv_id % 3), *turn)
        for conv_id, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    prefixes = {
        turns[:length] for turns in conversations for length in range(len(turns))
    }
    expected = [
        (conversations.index(turns), "".join(f"{role}:{text};" for role, text in turns))
        for turns in set(conversations) - prefixes
    ]
    chats_df = format_chats(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA), PLAIN_TEMPLATE
    )
    assert_rows_equal(chats_df.select("conv_id", "text"), expected)


def test_renders_chatml_with_assistant_training_spans(spark):
    rows = [
        (1, 0, "user", "Hé?"),
        (1, 1, " Assistant", "Hi 🙂"),
        (1, 2, "assistant", ""),
    ]
    (chat,) = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    assert chat.text.startswith(
        "<|im_start|>user\nHé?<|im_end|>\n<|im_start|>assistant\nHi"
    )
    training_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert training_texts == ["Hi 🙂<|im_end|>\n", "<|im_end|>\n"]


def test_splits_long_conversation_into_contiguous_parts(
    spark, many_chunks, no_broadcasts
):
    rows = [
        (conv_id, n, "user", str(n))
        for conv_id in (1, 2)
        for n in range(2500 + conv_id)
    ]
    parts = (
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), PLAIN_TEMPLATE)
        .orderBy("part")
        .collect()
    )
    assert [part[:3] for part in parts] == [(2, 0, 1024), (2, 1, 1024), (2, 2, 454)]
    assert "".join(part.text for part in parts) == "".join(
        f"user:{n};" for n in range(2502)
    )


def test_handles_edge_cases_without_python_udfs(spark, written_plans, explain):
    long_text = "x" * 500_000
    rows = [
        (1, 5, None, None),
        (1, 5, None, None),
        (1, None, "user", long_text),
        (None, 0, "user", "nobody's"),
        *[(2, 0, "user", text) for text in ("tied", "too")],
        *[(3, 7, "user", text) for text in ("too", "tied")],
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit("x"), "place": F.lit(1)}
    )
    chats_df = format_chats(turns_df, PLAIN_TEMPLATE)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*written_plans, explain(chats_df)])
    )
    first, second = chats_df.orderBy("conv_id").collect()
    assert first[:4] == (1, 0, 2, f"user:{long_text};unknown:;")
    assert second[:3] == (2, 0, 2)
