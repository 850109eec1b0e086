"""Mix sources to target weights using deterministic hash sampling.

Every document gets a fixed sampling hash, `draw`. A source contributes a whole number of epochs,
plus one extra copy of each document whose hash is below the source's threshold. Thresholds come
from histograms of token counts per hash range, so the documents are never sorted or shuffled.
All budgets use the same hashes, so the mix for a smaller budget is a subset of any larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_mod,
    when,
    xxhash64,
)

from callgauge.llm.rows import pack_rows, unpack_rows
from callgauge.operators.joins import join_lookup, join_null_safe
from callgauge.sources.workspace import materialize

# Keyed by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_EPOCHS = 2

# On the JVM, this matches a sequence of anything but the six ASCII whitespace characters.
_WORD_PATTERN = r"\S+"
_DRAW_BITS = 60
_BUCKET_BITS = 10


def mix_sources(
    docs_df: DataFrame,
    weights: Weights = WEIGHTS,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each input row unchanged and repeated as often as sampled.

    See `measure_documents` for `token_count`, and `plan_mixes` for targets and edge cases.
    """
    plan_df = plan_mixes(
        measure_documents(docs_df, token_count, seed), weights, [budget], max_epochs
    )
    copies_df = count_copies(
        pack_rows(docs_df, "source", draw=_sampling_hash(seed)), plan_df
    )
    return unpack_rows(
        copies_df.withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
    )


def measure_documents(
    docs_df: DataFrame, token_count: Column | None = None, seed: int = 0
) -> DataFrame:
    """Compute and checkpoint each row's `doc_id`, `source`, `size` and `draw`.

    `size` is `token_count`, which defaults to the number of words split on ASCII whitespace. Null
    or negative counts become 0. `draw` hashes the id and text, either of which may be null.
    """
    token_count = (
        regexp_count("text", lit(_WORD_PATTERN)) if token_count is None else token_count
    )
    token_count = greatest(token_count.cast("bigint"), lit(0))
    doc_stats_df = docs_df.select(
        "doc_id",
        "source",
        token_count.alias("size"),
        _sampling_hash(seed).alias("draw"),
    )
    return materialize(doc_stats_df)


def plan_mixes(
    doc_stats_df: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute `source_size`, `target`, `epochs` and `threshold` for each `budget` and `source`.

    A budget is a multiple of the total token count, allocated by weight. Targets are capped at
    `max_epochs` times the source size, and the excess is redistributed to sources below their cap.
    A null source is treated like any other, and sources missing from `weights` get no tokens.

    Documents are sampled whole, so a source can miss its target by up to half the document at its
    threshold. Rows with the same id and text share a hash and are included or excluded together.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise ValueError(
            "give at least one weight and one budget, and no negative amount"
        )
    sizes_df = doc_stats_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(_with_source_weights(sizes_df, weights))
    allocations = (
        _allocate_budget(sources_df, budget, max_epochs) for budget in set(budgets)
    )
    targets_df = reduce(DataFrame.unionByName, allocations).withColumn(
        "tokens", F.round("target").cast("bigint")
    )
    partial_epoch_tokens = try_mod("tokens", "source_size").alias("wanted")
    thresholds_df = _find_thresholds(
        doc_stats_df, targets_df.select("budget", "source", partial_epoch_tokens)
    )
    plan_df = join_null_safe(
        targets_df, thresholds_df, ["budget", "source"], "left"
    ).select(
        "budget",
        "source",
        "source_size",
        "target",
        expr("tokens div greatest(source_size, 1)").cast("int").alias("epochs"),
        coalesce("threshold", lit(0)).alias("threshold"),
    )
    return materialize(plan_df)


def count_copies(doc_stats_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join each row to its source's plan for every budget and add the number of `copies`."""
    extra_copy = (col("draw") < col("threshold")).cast("int")
    return join_lookup(doc_stats_df, plan_df, ["source"]).withColumn(
        "copies", col("epochs") + extra_copy
    )


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit("mix"), lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - _DRAW_BITS)


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return join_null_safe(sources_df, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight_array = lit([float(weight) for weight in weights])
    return sources_df.withColumn(
        "weight", get(weight_array, source_index % len(weights))
    )


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate tokens by weighted water-filling until the budget is spent or all sources are capped."""
    capacity = col("source_size") * max_epochs
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= capacity
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget * total_tokens - capped_tokens) / uncapped_weight)
            <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_rate
    target = least(col("weight") * tokens_per_weight, capacity)
    return sources_df.withColumns({"budget": lit(float(budget)), "target": target})


def _find_thresholds(doc_stats_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the hash threshold that selects about `wanted` tokens for each budget and source.

    Each pass builds a 1,024-bucket token histogram over one hash range, then narrows to the bucket
    where the cumulative sum crosses the target, until that bucket holds a single hash value.
    """
    keys = ["budget", "source"]
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy(*keys).orderBy("prefix")
    )
    boundary_df = targets_df.filter(col("wanted") > 0).withColumn(
        "prefix", lit(0).cast("bigint")
    )
    for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        prefixed_df = doc_stats_df.filter(col("size") > 0).withColumn(
            "prefix", shiftright("draw", shift)
        )
        in_range_df = join_lookup(
            prefixed_df,
            boundary_df.select(*keys, "prefix", "wanted"),
            ["source", "prefix"],
        )
        bucket = shiftright("draw", shift - _BUCKET_BITS).alias("prefix")
        histogram_df = in_range_df.groupBy(*keys, "wanted", bucket).agg(
            F.sum("size").alias("tokens"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining_df = histogram_df.withColumn(
            "wanted", col("wanted") - cumulative_tokens + col("tokens")
        )
        boundary_df = materialize(
            remaining_df.filter(col("wanted").between(0, col("tokens") - 1))
        )
        if boundary_df.filter(col("low") < col("high")).isEmpty():
            break
    include_boundary = (2 * col("wanted") >= col("tokens")).cast("int")
    return boundary_df.select(*keys, (col("low") + include_boundary).alias("threshold"))
