"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

When split into b blocks, two fingerprints that differ in at most d bits share at least b - d blocks.
Distinct fingerprints are therefore bucketed by every combination of b - d blocks, then compared by
Hamming distance within each bucket. No match is missed, and tasks emit spanning trees, not all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from callgauge.llm.batches import make_row_udf
from callgauge.llm.components import UnionFind, connected_components
from callgauge.llm.rows import pack_rows, unpack_rows
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SLICE_SIZE = 1024

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_BUCKETS_PER_BATCH = 512
# Shuffling a fingerprint costs about as much as this many comparisons.
_SHUFFLE_COST = 200


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a bigint: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle counts as
    one shingle. Null text, or text with no words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle_words}")
    return make_row_udf(partial(_simhash, width=shingle_words), "bigint")(
        text.cast("binary")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Fingerprints within Hamming distance `max_distance` are linked, so all null and empty texts form
    one group. Duplicate rows and ids are each grouped by their own text. `component_id` is null
    only if every id in the group is null. Other columns of `docs` are ignored.
    """
    fingerprints, groups = _find_duplicate_groups(docs, shingle_words, max_distance)
    group_ids = groups.select("fingerprint", col("keeper.doc_id").alias("first_id"))
    component_id = coalesce("first_id", "doc_id").alias("component_id")
    labelled = join_lookup(fingerprints, group_ids, ["fingerprint"], "left")
    return labelled.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `group_near_duplicates`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_cols = ["doc_id", "text_hash"]
    fingerprints, groups = _find_duplicate_groups(docs, shingle_words, max_distance)
    members = join_lookup(fingerprints, groups, ["fingerprint"]).groupBy(*key_cols)
    canonical_counts = members.agg(
        count_if(_dedup_sort_key() == col("keeper")).alias("keepers")
    )
    canonical_counts = materialize(canonical_counts.filter(col("keepers") != 1))
    packed = pack_rows(docs, "doc_id", text_hash=xxhash64("text"))
    deduplicated = join_lookup(packed, canonical_counts, key_cols, "left_anti")
    tied_keys = canonical_counts.filter(col("keepers") > 1)
    if not tied_keys.isEmpty():
        tied_rows = join_lookup(packed, tied_keys, key_cols, "left_semi")
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(key_cols))
    return unpack_rows(deduplicated)


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    blocks: int | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return edges (`node`, `other`) giving the same components as all pairs within `max_distance`.

    `blocks` and `slice_size` affect performance, not the components. By default the block count
    grows with the input to limit random collisions. Buckets larger than `slice_size` are split into
    slices. Edges within slices almost always connect a large near-duplicate cluster, so only the
    members left outside the bucket's largest component are compared with all the others.
    """
    if not 0 <= max_distance < (blocks or 64) <= 64:
        raise ValueError(
            "the distance must be below the number of blocks, which is at most 64"
        )
    masks = _block_masks(
        blocks or _choose_block_count(distinct_fingerprints.count(), max_distance),
        max_distance,
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(lit(masks)).alias("mask")
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    bucketed = bucketed.select("fingerprint", bucket)

    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    skewed_buckets = materialize(slice_counts.filter(col("slices") > 1))
    if skewed_buckets.isEmpty():
        return _link_within_groups(bucketed.groupBy("bucket"), max_distance)
    members = join_lookup(bucketed, skewed_buckets, ["bucket"], "left")
    slices = members.groupBy("bucket", _assign_slice(col("slices")))
    roots = connected_components(_link_within_groups(slices, max_distance))
    slice_pairs = _group_unresolved_slice_pairs(
        _with_roots(members.dropna(subset="slices"), roots), slice_size
    )
    return roots.toDF("node", "other").unionByName(
        _link_within_groups(slice_pairs, max_distance)
    )


def _assign_slice(num_slices: Column) -> Column:
    """Hash a member to a slice, salted by bucket so a cluster splits differently in each bucket."""
    return pmod(xxhash64("bucket", "fingerprint"), num_slices)


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return materialize(joined.withColumn("root", coalesce("root", "fingerprint")))


def _link_within_groups(groups: GroupedData, max_distance: int) -> DataFrame:
    members = groups.agg(collect_list("fingerprint").alias("members")).select("members")
    find_links = partial(_find_spanning_links, max_distance=max_distance)
    return members.filter(size("members") > 1).mapInArrow(
        find_links, "node bigint, other bigint"
    )


def _group_unresolved_slice_pairs(members: DataFrame, slice_size: int) -> GroupedData:
    """Group each bucket by slice pair, skipping pairs within its largest component (the core)."""
    component_sizes = members.groupBy("bucket", "root").count().groupBy("bucket")
    layouts = component_sizes.agg(
        F.max(struct("count", "root"))["root"].alias("core"),
        ceil(F.max("count") / slice_size).alias("inner"),
        ceil((F.sum("count") - F.max("count")) / slice_size).alias("outer"),
    )
    core_slices = col("inner")
    other_slices = col("outer")
    in_core = col("root") == col("core")
    num_pairs = when(in_core, other_slices).otherwise(other_slices + core_slices)
    replicated = join_lookup(
        members, materialize(layouts.filter(other_slices > 0)), ["bucket"]
    ).select(
        "bucket",
        "fingerprint",
        when(in_core, other_slices + _assign_slice(core_slices))
        .otherwise(_assign_slice(other_slices))
        .alias("own"),
        explode(sequence(lit(0), num_pairs - 1)).alias("met"),
    )
    return replicated.groupBy("bucket", least("own", "met"), greatest("own", "met"))


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints and, for multi-row groups, each fingerprint's canonical row key."""
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint_col)
    )
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct_fingerprints = materialize(
        by_fingerprint.agg(
            F.min(_dedup_sort_key()).alias("first"), count("*").alias("n")
        )
    )
    components = _with_roots(
        distinct_fingerprints,
        connected_components(link_fingerprints(distinct_fingerprints, max_distance)),
    )
    canonical_keys = components.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n").alias("rows")
    )
    groups = join_lookup(
        components, materialize(canonical_keys.filter(col("rows") > 1)), ["root"]
    )
    return fingerprints, materialize(groups.select("fingerprint", "keeper"))


def _simhash(text: bytes | None, width: int) -> int:
    words = (text or b"").lower().split()
    width = min(width, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_BATCH):
        chunk = np.fromiter(
            hashes, np.uint64, min(_SHINGLES_PER_BATCH, num_shingles - offset)
        )
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    def estimate_cost(blocks: int) -> float:
        key_bits = 64 * (blocks - max_distance) / blocks
        return comb(blocks, max_distance) * (
            _SHUFFLE_COST + num_fingerprints / 2**key_bits / 2
        )

    return min(range(max_distance + 1, 65), key=estimate_cost)


def _block_masks(blocks: int, max_distance: int) -> np.ndarray:
    """Return a bitmask for each combination of blocks that a near-duplicate pair may share."""
    bounds = [1 << (64 * block // blocks) for block in range(blocks + 1)]
    single_block_masks = [high - low for low, high in zip(bounds, bounds[1:])]
    masks = [
        sum(subset)
        for subset in combinations(single_block_masks, blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges, comparing members at offsets 1, 2, ... in many buckets at once."""
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_PER_BATCH):
            buckets = batch["members"].slice(start, _BUCKETS_PER_BATCH)
            members = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            nodes, node_ids = np.unique(members, return_inverse=True)
            bits = members.view(np.uint64)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            union_find = UnionFind(len(nodes))
            indices = np.arange(len(members))
            for offset in range(1, sizes.max()):
                indices = indices[indices + offset < bucket_ends[indices]]
                matches = indices[
                    np.bitwise_count(bits[indices] ^ bits[indices + offset])
                    <= max_distance
                ]
                union_find.link(node_ids[matches], node_ids[matches + offset])
            roots = nodes[union_find.roots(np.arange(len(nodes)))]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
            )
