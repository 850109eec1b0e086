r"""Format conversations as ChatML training texts with a loss mask, and parse them back.

A turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Text is escaped to prevent marker
injection: each sequence of `<`, any number of backslashes and `|` gets one extra backslash. This is
fully reversible and leaves all other text unchanged. Roles are percent-encoded, which does not
affect the standard ones.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from callgauge.llm.layouts import LAYOUTS, Layout, with_canonical_turns
from callgauge.llm.rows import pack_rows, unpack_rows
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MAX_TURNS = 1024
MAX_BYTES = 4 << 20


def group_turns_into_records(
    df: DataFrame, max_turns: int = MAX_TURNS, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Group rows with `conv_id`, `turn`, `role` and `text` into conversation records.

    A record has `conv_id`, its `turns`, its first `turn` number, and a `whole` flag that is true if
    it holds the entire conversation. A conversation with more than `max_turns` rows, or more than
    `max_bytes` of roles and texts, is never collected in one task. Instead, each turn becomes a
    record, and concatenating their formatted texts gives the formatted conversation.

    Null roles and texts become empty strings. Rows with a null turn number sort last. Rows with
    the same turn number are all kept, ordered by role and text. Rows with a null `conv_id` form one
    conversation.
    """
    message_fields = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    entry = struct(
        isnull("turn").alias("last"), "turn", struct(*message_fields).alias("spoken")
    )
    entries = df.select("conv_id", entry.alias("entry"))
    content_bytes = sum(
        F.sum(octet_length(f"entry.spoken.{name}")) for name in ("role", "text")
    )
    sizes = entries.groupBy("conv_id").agg(
        count("*").alias("count"), content_bytes.alias("bytes")
    )
    turn_limit = when(col("bytes") > max_bytes, 1).otherwise(max_turns)
    oversized_ids = materialize(
        sizes.filter(col("count") > turn_limit).select("conv_id")
    )

    within_limits = join_lookup(
        entries, oversized_ids, ["conv_id"], "left_anti"
    ).groupBy("conv_id")
    records = within_limits.agg(
        sort_array(collect_list("entry")).alias("entries"), lit(True)
    )
    if not oversized_ids.isEmpty():
        oversized_entries = join_lookup(
            entries, oversized_ids, ["conv_id"], "left_semi"
        )
        records = records.union(
            oversized_entries.select("conv_id", array("entry"), lit(False))
        )
    return records.toDF("conv_id", "entries", "whole").select(
        "conv_id",
        col("entries")[0]["turn"].alias("turn"),
        "whole",
        col("entries.spoken").alias("turns"),
    )


def format_chats(
    df: DataFrame,
    record: Column | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Add the columns from `with_canonical_turns`, the `formatted` text and its `loss_spans`.

    Each span gives the `start` and exclusive `end`, in code points, of the text of a turn whose
    role is in `loss_roles`. Both columns are null for a record that matches no layout.
    """
    turns = pack_rows(with_canonical_turns(df, record, layouts), "turns")

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        body = regexp_replace(turn["text"], r"<(\\*+)\|", r"<\\$1|")
        is_loss_role = turn["role"].isin(*loss_roles)
        return struct(
            header.alias("head"), body.alias("body"), is_loss_role.alias("learned")
        )

    rendered = turns.withColumn("pieces", transform("turns", render_turn))
    turn_texts = transform(
        "pieces", lambda p: concat(p["head"], p["body"], lit(TURN_END))
    )
    return unpack_rows(
        rendered,
        formatted=array_join(turn_texts, ""),
        loss_spans=_compute_loss_spans("pieces"),
    )


def unescape(text: str) -> str:
    """Undo the marker escaping applied to a text in a formatted conversation."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original (role, text) pairs."""
    turns = (
        turn.removesuffix(TURN_END).split("\n", 1)
        for turn in formatted.split(TURN_START)[1:]
    )
    return [(unquote_plus(role), unescape(text)) for role, text in turns]


def _compute_loss_spans(turns_column: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["written"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["learned"], extended_spans).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("written"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("written"), empty_spans.alias("spans"))
    return aggregate(turns_column, initial_state, accumulate_spans)["spans"]
