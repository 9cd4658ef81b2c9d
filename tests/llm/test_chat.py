"""All conversations and references in this file are synthetic test data."""

import math
import random
from hashlib import sha256

from pyspark.sql.functions import lit

from doiweave.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    digest_chats,
    format_chats,
    parse_turns,
    text_parts,
    extract_loss_text,
)
from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan
from tests.support.data import rows


def make_part(
    kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None
):
    return kind, text, ref, width, height, seconds, pages


def create_turns_df(spark, input_rows):
    return spark.createDataFrame(
        input_rows, f"conv_id LONG, turn INT, role STRING, parts ARRAY<{PART_SCHEMA}>"
    )


def parse_formatted_chats(formatted_df):
    return rows(
        formatted_df.select(
            "conv_id",
            parse_turns("formatted"),
            extract_loss_text("formatted", "loss_spans"),
        )
    )


def test_formats_attachments_as_ordered_placeholders_with_refs_and_token_counts(spark):
    question = [
        make_part("text", "🙂?"),
        make_part("image", ref="a.png", width=57, height=28),
    ]
    question.append(make_part("audio", ref="b", seconds=0.5))
    answer = [
        make_part("text", "See "),
        make_part("document", ref="c.pdf", pages=2),
        make_part(None, "here."),
    ]
    formatted_df = format_chats(
        create_turns_df(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    )
    text = "<|turn|>user<|say|>🙂?<|image|><|audio|><|end|><|turn|>assistant<|say|>See <|document|>here.<|end|>"
    attachments = (
        (text.index("<|image"), "image", "a.png", 3),
        (text.index("<|audio"), "audio", "b", 13),
        (text.index("<|document"), "document", "c.pdf", 512),
    )
    loss_spans = ((text.index("See"), 4), (text.index("here"), 5))
    assert rows(formatted_df) == [(1, 0, 2, text, loss_spans, attachments, 528)]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(format_chats(create_turns_df(spark, [(1, 0, "user", [])])))
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_visitor_subclass_can_add_a_part_type(spark):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return self.placeholder(part, "video", self.units(part["seconds"]) * 100)

    parts = [
        make_part("video", seconds=2.0),
        make_part("<|end|>"),
        make_part("image", width=-1),
        make_part("audio", seconds=math.nan),
    ]
    formatted_df = format_chats(
        create_turns_df(spark, [(1, 0, "user", parts)]), VideoPartVisitor()
    )
    expected = "<|turn|>user<|say|><|video|><|attachment|><|image|><|audio|><|end|>"
    assert rows(formatted_df.select("formatted", "attachments.n_tokens")) == [
        (expected, (200, 1, 1, 1))
    ]


def test_control_tokens_are_escaped_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "[",
        ">",
        "end",
        "<|end|>",
        "<|turn|>",
        "<|say|>",
        "</s>",
        "[INST]",
        "\n",
        "$1",
        "é",
    ]
    input_rows, expected = [], []
    for conv_id in range(300):
        role, *texts = (
            "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(4)
        )
        parts = [make_part("text", text) for text in texts]
        input_rows += [(conv_id, 0, role, parts), (conv_id, 1, "assistant", parts)]
        expected.append(
            (
                conv_id,
                ((role, "".join(texts)), ("assistant", "".join(texts))),
                "".join(texts),
            )
        )
    formatted_df = format_chats(create_turns_df(spark, input_rows))
    assert sorted(parse_formatted_chats(formatted_df)) == expected
    for (text,) in rows(formatted_df.select("formatted")):
        assert (text.count("<|"), text.count("</s>"), text.count("[INST]")) == (6, 0, 0)


def test_control_tokens_split_across_parts_are_escaped(spark):
    tokens = ["<s>", "</s>", "[INST]", "[/INST]", "<|image|>"]
    splits = [
        (token[:offset], token[offset:])
        for token in tokens
        for offset in range(len(token))
    ]
    input_rows = [
        (n, 0, "assistant", [make_part("text", fragment) for fragment in pair])
        for n, pair in enumerate(splits)
    ]
    formatted_df = format_chats(create_turns_df(spark, input_rows))
    assert not [
        text
        for (text,) in rows(formatted_df.select("formatted"))
        for token in tokens
        if token in text
    ]
    joined_texts = enumerate(map("".join, splits))
    assert sorted(parse_formatted_chats(formatted_df)) == [
        (n, (("assistant", text),), text) for n, text in joined_texts
    ]


def test_handles_edge_case_rows(spark):
    input_rows = [
        (None, n, "assistant", [make_part("text", text)])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_rows += [(2, 0, "user", [make_part("text", text)]) for text in "bab"] + [
        (2, 1, None, None),
        (2, 2, "x", [None]),
    ]
    formatted_df = format_chats(
        create_turns_df(spark, input_rows).withColumns(
            {"segment": lit(9), "text": lit("ignored")}
        )
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert set(parse_formatted_chats(formatted_df)) == {
        (None, tuple(("assistant", text) for text in texts), "".join(texts)),
        (2, (("user", "a"), ("user", "b"), ("user", "b"), ("", ""), ("x", "")), ""),
    }


def test_segments_long_conversations_regardless_of_turn_numbers(spark, as_if_large):
    turn_numbers = [*range(0, 12_000, 1000), *[12_000] * 12, None]
    long_chat = [
        (None, n, "user", [make_part("text", str(n))]) for n in reversed(turn_numbers)
    ]
    formatted_df = format_chats(
        create_turns_df(spark, [*long_chat, (1, None, "b", []), (1, 99_999, "a", [])]),
        turns_per_segment=10,
    )
    turns = tuple(("user", str(n)) for n in turn_numbers)
    expected = {(None, n, turns[10 * n : 10 * n + 10]) for n in range(3)} | {
        (1, 0, (("a", ""), ("b", "")))
    }
    assert (
        set(rows(formatted_df.select("conv_id", "segment", parse_turns("formatted"))))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(format_chats(create_turns_df(spark, []))) == []


def test_digests_cover_all_segments_with_null_texts_and_tied_turns(spark):
    turns = [
        (0, "user", None),
        (1, "assistant", "a"),
        (1, "assistant", "</s>é"),
        (1, "user", "b"),
        (None, None, "c"),
    ]
    input_rows = [*((1, *turn) for turn in turns), (2, 0, "user", "")]
    turns_df = spark.createDataFrame(
        input_rows, "conv_id LONG, turn INT, role STRING, text STRING"
    )
    formatted_df = format_chats(
        turns_df.withColumn("parts", text_parts("text")), turns_per_segment=2
    )
    transcript = "user\n\nassistant\n</s>é\nassistant\na\nuser\nb\n\nc\n"
    assert sorted(row[:5] for row in rows(digest_chats(formatted_df))) == [
        (
            1,
            5,
            sha256(transcript.encode()).hexdigest(),
            6,
            sha256("</s>éa".encode()).hexdigest(),
        ),
        (2, 1, sha256(b"user\n\n").hexdigest(), 0, sha256().hexdigest()),
    ]
    assert rows(digest_chats(format_chats(create_turns_df(spark, [])))) == []
