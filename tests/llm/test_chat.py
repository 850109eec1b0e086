"""Tests for chat layout normalization and reversible formatting. All chat turns are synthetic."""

import hashlib
import json
import random

from pyspark.sql.functions import col

from callgauge.llm.chat import (
    format_chats,
    group_turns_into_records,
    parse_chat,
    unescape,
)
from callgauge.llm.layouts import Layout, Turn, with_canonical_turns
from callgauge.llm.queries import digest_chats, formatted_chats
from callgauge.sources.tables import read_raw_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from tests.support import index_by_key, collect_records

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yo")]
TURN_ROW_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_json_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "record string")


def convert_chat_records(spark, texts, **options) -> list[dict]:
    return collect_records(
        with_canonical_turns(make_json_df(spark, texts), col("record"), **options)
    )


def extract_turns(row: dict) -> list[tuple] | None:
    return row["turns"] and [(turn["role"], turn["text"]) for turn in row["turns"]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_all_layouts_normalize_to_same_turns(spark):
    def make_messages(role_key, text_key, roles=("user", "assistant"), wrap=str):
        return [
            {role_key: role, text_key: wrap(text)}
            for role, text in zip(roles, ("Hi", "Yo"))
        ]

    def make_blocks(text):
        return [{"type": "text", "text": text}]

    records = {
        "messages": {"messages": make_messages("role", "content"), "id": 7},
        "message_blocks": {
            "messages": make_messages("role", "content", wrap=make_blocks)
        },
        "content_parts": {
            "contents": make_messages("role", "parts", ("user", "model"), make_blocks)
        },
        "speakers": {"conversations": make_messages("from", "value", ("human", "gpt"))},
        "turns": {"turns": make_messages("role", "text")},
        "instruction": {"instruction": "Hi", "input": "", "output": "Yo"},
        "instruction_context": {"instruction": "Hi", "response": "Yo"},
        "completion": {"prompt": "Hi", "completion": "Yo", "system": None},
        "response": {"prompt": "Hi", "response": "Yo"},
        "question": {"question": "Hi", "answer": "Yo", "meta": {"prompt": "ignored"}},
    }
    rows = convert_chat_records(spark, map(json.dumps, records.values()))
    assert [(row["layout"], extract_turns(row)) for row in rows] == [
        (n, SAMPLE_TURNS) for n in records
    ]
    assert len({row["shape"] for row in rows}) == len(records)


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"a": [{"b": 1}, {"c": 2}], "d": "x"},
        {"d": 5, "e": None, "a": [{"c": "y", "b": "z"}]},
        {"a": {"b": 1, "c": 2}, "d": "x"},
        {"a.b": 1, "a.c": 2, "d": "x"},
    ]
    first, *others = (
        row["shape"] for row in convert_chat_records(spark, map(json.dumps, records))
    )
    assert others[0] == first and len(set(others)) == 3


def test_handles_optional_fields_numbers_and_invalid_records(spark):
    full_record = r'{"system": "Add", "instruction": "Sum \ud800", "input": "1 1", "output": 2.50}'
    rows = convert_chat_records(
        spark, [full_record, '{"prompt": "alone"}', "[]", '{"prompt": ', "", None]
    )
    assert extract_turns(rows[0]) == [
        ("system", "Add"),
        ("user", "Sum ?\n\n1 1"),
        ("assistant", "2.50"),
    ]
    assert [(row["layout"], row["turns"]) for row in rows[1:]] == [(None, None)] * 5
    assert [row["shape"] is None for row in rows] == [False] * 3 + [True] * 3


def test_custom_layout_reads_struct_columns(spark):
    df = spark.createDataFrame(
        [(("Hi", "Yo"),)], "ticket struct<ask: string, reply: string>"
    )
    layout = Layout(
        "ticket", [Turn("user", "ticket.ask"), Turn("assistant", "ticket.reply")]
    )
    (row,) = collect_records(
        format_chats(with_conflicting_columns(df), layouts=[layout])
    )
    expected = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYo<|im_end|>\n"
    assert row["formatted"] == expected
    assert row["loss_spans"] == [{"start": 52, "end": 54}]
    assert_conflicting_columns_unchanged([row])


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "😀",
        "% +",
        "assistant",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in "abcd"]
        for _ in range(300)
    ]
    chats.append([("assistant", "<" + "\\" * 300_000 + "|" + "long " * 200_000)])
    texts = [
        json.dumps({"turns": [{"role": r, "text": t} for r, t in chat]})
        for chat in chats
    ]
    *rows, unmatched_row = collect_records(
        format_chats(make_json_df(spark, [*texts, "{}"]), col("record"))
    )
    for chat, row in zip(chats, rows, strict=True):
        loss_texts = [
            unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"]
        ]
        assert parse_chat(row["formatted"]) == chat
        assert loss_texts == [text for role, text in chat if role == "assistant"]
        assert row["formatted"].count("<|") == 2 * len(chat)
    assert unmatched_row["formatted"] is unmatched_row["loss_spans"] is None


def test_digests_preserve_turn_order_for_edge_cases_and_split_conversations(spark):
    long_chat = [(1, turn, "assistant", f"<|{turn}") for turn in range(-3, 50)]
    edge_cases = [
        (2, None, "user", "last"),
        (2, 0, "user", None),
        (2, 0, None, "a"),
        (2, 0, None, "a"),
    ]
    df = spark.createDataFrame(
        [*long_chat[::-1], *edge_cases, (None, 0, "user", "x")], TURN_ROW_SCHEMA
    )
    chats_df = format_chats(
        group_turns_into_records(with_conflicting_columns(df), max_turns=8)
    )
    digests = index_by_key(digest_chats(chats_df), "conv_id")
    assert chats_df.filter("conv_id = 1").count() == 53
    assert {key: row["n_turns"] for (key,), row in digests.items()} == {
        1: 53,
        2: 4,
        None: 1,
    }
    assert digests[1,]["loss_sha256"] == sha256("".join(row[3] for row in long_chat))
    assert digests[2,]["turns_sha256"] == sha256("\na\n\na\nuser\n\nuser\nlast\n")
    assert (digests[2,]["loss_chars"], digests[2,]["loss_sha256"]) == (0, sha256(""))


def test_null_key_rows_have_same_digest_whether_grouped_or_split(spark):
    null_key_rows = [
        (None, None if n % 2 else n % 5, "assistant", str(n % 7)) for n in range(60)
    ]
    df = spark.createDataFrame(null_key_rows, TURN_ROW_SCHEMA)
    grouped_df, split_df = (
        digest_chats(format_chats(group_turns_into_records(df, n))) for n in (60, 59)
    )
    assert collect_records(grouped_df) == collect_records(split_df)


def test_conversation_over_max_bytes_is_split_without_changing_digest(spark):
    large_turns = [(1, turn, "assistant", f"{turn}" + "é" * 20) for turn in range(3)]
    small_turns = [(2, 0, "user", "Hi"), (2, 1, "assistant", None)]
    df = spark.createDataFrame(
        [*large_turns, *small_turns, (3, 0, "user", "x" * 200)], TURN_ROW_SCHEMA
    )
    parts_df = group_turns_into_records(df, max_bytes=100)
    actual = sorted(
        (row["conv_id"], len(row["turns"]), row["whole"])
        for row in collect_records(parts_df)
    )
    assert actual == [*[(1, 1, False)] * 3, (2, 2, True), (3, 1, True)]
    split_df, grouped_df = (
        digest_chats(format_chats(records_df))
        for records_df in (parts_df, group_turns_into_records(df))
    )
    assert index_by_key(split_df, "conv_id") == index_by_key(grouped_df, "conv_id")


def test_empty_input_returns_no_chats(spark):
    assert digest_chats(
        format_chats(
            group_turns_into_records(spark.createDataFrame([], TURN_ROW_SCHEMA))
        )
    ).isEmpty()


def test_sample_conversations_round_trip(spark, sample):
    chats = collect_records(formatted_chats(spark, sample).sort("conv_id", "turn"))
    source_rows = collect_records(
        read_raw_table(spark, sample, "conversations").sort("conv_id", "turn")
    )
    parsed = [
        (chat["conv_id"], *turn)
        for chat in chats
        for turn in parse_chat(chat["formatted"])
    ]
    assert parsed == [(row["conv_id"], row["role"], row["text"]) for row in source_rows]
