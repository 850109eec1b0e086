"""Detect benchmark contamination in training documents using a positional index.

An item (`item_id`, `text`) is matched by its sliding *windows*: every `window_words` consecutive
words, or all its words if it has fewer. Matching ignores ASCII case and ASCII punctuation.

Null and empty texts have no words, in both documents and the benchmark. Each document row is
evaluated on its own text, regardless of its id. Benchmark rows that share an id form one item; a
row with a null id still contaminates documents, but is not listed among their items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from callgauge.llm.postings import as_term, find_phrases, tokenize, write_postings
from callgauge.llm.rows import pack_rows, text_join_key, unpack_rows
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize, scratch_folder

WINDOW_WORDS = 10
SLOP = 2


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return one row per match of an item's window: `doc_id`, `item_id`, `first`, `last`, `exact`.

    Positions are zero-based word offsets. In an inexact match, each word is within `slop` of its
    expected position, for example after a small insertion or a swap.
    """
    windows, matches = _search_benchmark_windows(docs, benchmark, window_words, slop)
    item_matches = join_lookup(
        matches, windows.select("phrase_id", "item_id"), ["phrase_id"]
    )
    doc_keys = docs.select("doc_id", text_join_key().alias("text_key"))
    doc_matches = join_lookup(doc_keys, materialize(item_matches), ["text_key"])
    return doc_matches.select("doc_id", "item_id", "first", "last", "exact")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `contaminated`, `item_ids` and `near_item_ids` to every row.

    `n_hit` counts the words covered by exact matches, `item_ids` lists their items, and any exact
    match flags a row as `contaminated`. `near_item_ids` lists the items matched only within `slop`.
    """
    windows, matches = _search_benchmark_windows(docs, benchmark, window_words, slop)
    matched_position = explode(sequence("first", "last")).alias("position")
    hit_counts = (
        matches.filter("exact")
        .select("text_key", matched_position)
        .distinct()
        .groupBy("text_key")
        .count()
    )
    phrase_matches = matches.groupBy("text_key", "phrase_id").agg(
        F.max("exact").alias("exact")
    )
    item_matches = join_lookup(
        phrase_matches, windows.select("phrase_id", "item_id"), ["phrase_id"]
    )
    items_by_text = item_matches.groupBy("text_key").agg(
        collect_set(when(col("exact"), col("item_id"))).alias("exact_ids"),
        collect_set("item_id").alias("all_ids"),
    )
    contamination = materialize(items_by_text.join(hit_counts, "text_key", "left"))

    n_words = coalesce(array_size(tokenize()), lit(0)).cast("bigint")
    packed_docs = pack_rows(docs, text_key=text_join_key(), n_words=n_words)
    return unpack_rows(
        join_lookup(packed_docs, contamination, ["text_key"], "left"),
        "n_words",
        n_hit=coalesce("count", lit(0)),
        contaminated=col("count").isNotNull(),
        item_ids=coalesce(sort_array("exact_ids"), array()),
        near_item_ids=coalesce(
            sort_array(array_except("all_ids", "exact_ids")), array()
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows, unchanged, that match no window within `slop` (exact match by default)."""
    _, matches = _search_benchmark_windows(docs, benchmark, window_words, slop)
    contaminated_keys = materialize(matches.select("text_key").distinct())
    return unpack_rows(
        join_lookup(
            pack_rows(docs, text_key=text_join_key()),
            contaminated_keys,
            ["text_key"],
            "left_anti",
        )
    )


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark's windows and their matches. The index is deleted after the search."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word: {window_words}")
    items = benchmark.select("item_id", transform(tokenize(), as_term).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = items.filter(size("words") > 0).withColumn("start", explode(starts))
    windows = exploded.select(
        "item_id", F.slice("words", col("start"), window_words).alias("terms")
    )
    phrase_id = text_join_key(array_join("terms", " "))
    windows = materialize(windows.distinct().withColumn("phrase_id", phrase_id))

    phrases = materialize(windows.select("phrase_id", "terms").distinct())
    with scratch_folder(docs.sparkSession, "postings") as folder:
        postings = write_postings(docs, folder, phrases)
        return windows, materialize(find_phrases(postings, phrases, slop))
