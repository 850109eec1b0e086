"""Queries that run each corpus operator with its standard settings on the tables at a location.

The results are audit tables with the ids, counts and digests needed to verify a run.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from callgauge.llm import mixing, sharding
from callgauge.llm.chat import (
    format_chats,
    group_turns_into_records,
    parse_chat,
    unescape,
)
from callgauge.llm.decontamination import measure_contamination
from callgauge.llm.language import identify_languages, train_language_models
from callgauge.llm.line_dedup import remove_repeated_blocks
from callgauge.llm.neighbours import VectorIndex
from callgauge.llm.pii import find_personal_data
from callgauge.llm.rows import read_documents
from callgauge.llm.simhash import group_near_duplicates
from callgauge.llm.toxicity import classify_toxicity, train_chain
from callgauge.sources.tables import read_raw_table

_COUNTED_KINDS = ("email", "ip", "card", "phone")
_ID_BYTES = 8
_DIGESTS_PER_BATCH = 1024
_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def source_mix(
    spark: SparkSession, location: str, budget: float = mixing.BUDGET
) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    doc_sizes = mixing.measure_documents(read_documents(spark, location))
    doc_copies = mixing.count_copies(
        doc_sizes, mixing.plan_mixes(doc_sizes, mixing.WEIGHTS, [budget])
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return doc_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score documents for junk, then toxicity, with a classifier chain trained on the labels."""
    docs = read_documents(spark, location)
    is_junk = (col("quality") == 0).alias("junk")
    labels = read_raw_table(spark, location, "labels").select(
        "doc_id", is_junk, "toxic"
    )
    predictions = classify_toxicity(docs, train_chain(docs, labels, ["junk", "toxic"]))
    return predictions.select("doc_id", "toxic", "toxic_score", "junk", "junk_score")


def shard_assignment(
    spark: SparkSession, location: str, shards: int = sharding.DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    `law` is always `key`: placement depends on the id, and documents move only to the new shard.
    """
    topology = sharding.Topology.uniform(shards)
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_documents(spark, location).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + _ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, topology, tiebreak="text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        topology.grown().place(col("doc_id"))["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def formatted_chats(spark: SparkSession, location: str) -> DataFrame:
    """Format each conversation as training text, with its loss mask spans."""
    chats = format_chats(
        group_turns_into_records(read_raw_table(spark, location, "conversations"))
    )
    return chats.select("conv_id", "turn", "whole", "formatted", "loss_spans")


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four main PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_personal_data(read_documents(spark, location)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(
    spark: SparkSession, location: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours by cosine for each `vec_id` divisible by `query_every`."""
    embeddings = read_raw_table(spark, location, "embeddings")
    queries = embeddings.where(col("vec_id") % query_every == 0)
    return VectorIndex.build(embeddings).search(queries)


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    deduplicated = remove_repeated_blocks(read_documents(spark, location))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", n_removed, "removed_chars")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents `held_out` from training.

    Rows with a null id are excluded from both the training set and the holdout set.
    """
    docs = read_documents(spark, location)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_models(docs.where(~is_held_out))
    )
    held_out_flag = coalesce(is_held_out, lit(False)).alias("held_out")
    return predictions.select(
        "doc_id", held_out_flag, "lang_pred", "score", "rejected", "entropy"
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return group_near_duplicates(read_documents(spark, location)).withColumn(
        "fingerprint", fingerprint_hex
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark = read_raw_table(spark, location, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(read_documents(spark, location), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def digest_chats(chats: DataFrame) -> DataFrame:
    """Parse formatted chat parts and return counts and SHA-256 digests per conversation.

    One digest covers the roles and texts of all turns, the other the text under the loss mask. The
    parts of a split conversation are hashed incrementally, in order, without being collected.
    """
    parts = chats.select("conv_id", "turn", "turns", "whole", "formatted", "loss_spans")
    split_parts = parts.where(~col("whole")).repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), "turns"
    )
    grouped_parts = (
        parts.where("whole").unionByName(sorted_parts).drop("turn", "turns", "whole")
    )
    return grouped_parts.mapInArrow(
        _digest_batches, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    digests = (
        _digest_conversation(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _CHAT_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        row["formatted_chars"] += len(part["formatted"])
        for role, text in parse_chat(part["formatted"]):
            row["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            row["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **row,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
