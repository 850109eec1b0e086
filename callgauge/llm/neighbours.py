"""Approximate cosine nearest neighbour search using multi-index hashing of learned binary codes.

Each code is split into four 16-bit substrings, each indexed in its own hash table. Two codes within
Hamming distance r differ by at most r / 4 bits in some substring, so probing that radius around a
query's substrings finds every code within r. Candidates are reranked by exact cosine similarity.

The tables are partitioned into *cells* by the leading bits of the substring, and a query is routed
only to the cells it needs to probe. Oversized cells are salted into *slices* to handle skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from callgauge.llm.binary_codes import (
    CODE_BITS,
    Codebook,
    hamming_distance,
    to_normalized_matrix,
)
from callgauge.llm.rows import hash_sample
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

DEFAULT_NEIGHBOURS = 5
SAMPLE_ROWS = 10_000
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.98

_NUM_HASH_TABLES = 4
_SUBSTRING_BITS = CODE_BITS // _NUM_HASH_TABLES
_SLICE_BYTES = 8 << 20
_QUERIES_PER_SLICE = 2048
_RADIUS_STEP = 8
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, distance bigint"


@dataclass(frozen=True)
class VectorIndex:
    """A `codebook` and `size` checkpointed `entries`, each with `vec_id`, `vector` and `code`."""

    codebook: Codebook
    entries: DataFrame
    size: int

    @classmethod
    def build(
        cls, df: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> "VectorIndex":
        """Index all valid (`vec_id`, `embedding`) rows, training on `sample_rows` of them.

        A row is skipped, both here and as a query, if its id or vector is null, or if the vector is
        zero, has a null or non-finite component, or does not have the most common dimension.
        """
        lengths_df = (
            _filter_valid_vectors(df).groupBy(F.size("vector").alias("length")).count()
        )
        most_common = lengths_df.orderBy(desc("count"), "length").first()
        dimension, size = most_common or (1, 0)
        valid_df = _filter_valid_vectors(df).filter(F.size("vector") == dimension)
        sample = hash_sample(valid_df, "vec_id", sample_rows, seed).toArrow()["vector"]
        codebook = Codebook.learn(to_normalized_matrix(sample, dimension), seed)
        return cls(codebook, _encode_vectors(df, codebook), size)

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_NEIGHBOURS,
        radius: int | None = None,
        slice_rows: int | None = None,
    ) -> DataFrame:
        """Return the top `k` hits for each query as `query_id`, `rank`, `vec_id` and `score`.

        Queries have the same columns as the indexed rows and never match their own id. Ties go to
        the smaller id. Rows that share an id are deduplicated, keeping the best score. The Hamming
        `radius` is calibrated if omitted, and is increased for queries with fewer than `k` hits.
        `slice_rows` limits the entries per task and does not affect the result.
        """
        if k < 1:
            raise ValueError(f"at least one neighbour must be asked for: {k}")
        radius = self.calibrate_radius(k) if radius is None else radius
        pending_df = _encode_vectors(queries, self.codebook)
        completed_dfs = []
        while True:
            top_k_df = materialize(
                _rank_top_k_hits(self._probe(pending_df, k, radius, slice_rows), k)
            )
            completed_ids_df = top_k_df.filter(col("rank") == k).select("query_id")
            pending_df = materialize(
                pending_df.join(completed_ids_df.toDF("vec_id"), "vec_id", "left_anti")
            )
            if radius >= CODE_BITS or pending_df.isEmpty():
                break
            completed_dfs.append(
                top_k_df.join(completed_ids_df, "query_id", "left_semi")
            )
            radius = CODE_BITS if self.size <= k else radius + _RADIUS_STEP
        for completed_df in completed_dfs:
            top_k_df = top_k_df.unionByName(completed_df)
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def calibrate_radius(
        self,
        k: int = DEFAULT_NEIGHBOURS,
        recall: float = TARGET_RECALL,
        num_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the smallest Hamming radius that achieves the target `recall`.

        Ground truth comes from a brute-force search for `num_queries` sampled entries. Each has a
        distinct code, so duplicates cannot dominate the sample. If no neighbours are found, there
        is no evidence for a smaller radius, so the maximum is returned.
        """
        codes_df = materialize(
            hash_sample(self.entries.select("code").distinct(), "code", num_queries)
        )
        entries_by_code = self.entries.join(broadcast(codes_df), "code").groupBy("code")
        first_entries_df = entries_by_code.agg(
            F.min(struct("vec_id", "vector")).alias("first")
        )
        sample_queries = first_entries_df.select("first.*", "code").toArrow()
        scan = partial(
            _brute_force_search,
            queries=sample_queries,
            k=k,
            dimension=len(self.codebook.centre),
        )
        ground_truth_df = _rank_top_k_hits(
            self.entries.mapInArrow(scan, _HITS_SCHEMA), k
        )
        counts = dict(ground_truth_df.groupBy("distance").count().collect())
        cumulative_counts = np.cumsum(
            [counts.get(distance, 0) for distance in range(CODE_BITS + 1)]
        )
        return (
            int(np.searchsorted(cumulative_counts, recall * cumulative_counts[-1]))
            if counts
            else CODE_BITS
        )

    def _probe(
        self, queries: DataFrame, k: int, radius: int, slice_rows: int | None
    ) -> DataFrame:
        """Return each query's top `k` entries within `radius` from every slice it probes."""
        dimension = len(self.codebook.centre)
        slice_rows = slice_rows or max(_SLICE_BYTES // (8 * dimension), 1)
        cell_bits = min((self.size // slice_rows).bit_length(), _SUBSTRING_BITS)
        probe_masks = lit(_build_probe_masks(cell_bits, radius // _NUM_HASH_TABLES))
        entries_df = _explode_by_hash_table(self.entries, cell_bits)
        probes_df = _explode_by_hash_table(queries, cell_bits).withColumn(
            "flip", explode(probe_masks)
        )
        probes_df = probes_df.withColumn("cell", col("cell").bitwiseXOR(col("flip")))

        join_keys = ["table", "cell"]
        entry_slices_df = entries_df.groupBy(*join_keys).agg(
            ceil(count("*") / slice_rows).alias("entry_slices")
        )
        query_slices = ceil(count("*") / min(slice_rows, _QUERIES_PER_SLICE))
        query_slices_df = probes_df.groupBy(*join_keys).agg(
            query_slices.alias("query_slices")
        )
        cells_df = materialize(entry_slices_df.join(query_slices_df, join_keys))

        def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
            row_hash = xxhash64("vec_id", monotonically_increasing_id())
            df = join_lookup(df.withColumn("spread", row_hash), cells_df, join_keys)
            df = df.withColumn(salt_col, pmod("spread", col(f"{salt_col}s")))
            df = df.withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            group_keys = [*join_keys, "entry_slice", "query_slice"]
            return df.select(*group_keys, "vec_id", "vector", "code").groupBy(
                *group_keys
            )

        search = _SliceSearch(k, radius, cell_bits, dimension)
        cogrouped = salt_and_group(entries_df, "entry_slice", "query_slice").cogroup(
            salt_and_group(probes_df, "query_slice", "entry_slice")
        )
        return cogrouped.applyInArrow(
            lambda left, right: search.run(left, right), _HITS_SCHEMA
        )


@dataclass(frozen=True)
class _SliceSearch:
    """Searches one slice of a cell's entries for one slice of the queries routed to it."""

    k: int
    radius: int
    cell_bits: int
    dimension: int

    def run(self, entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(entries) or not len(queries):
            return _build_hits_table([])
        table = entries["table"][0].as_py()
        cell = entries["cell"][0].as_py()
        low_bits = _SUBSTRING_BITS - self.cell_bits
        ids, codes, vectors = _to_numpy_arrays(entries, self.dimension)
        buckets = _extract_code_substring(codes, table) % (1 << low_bits)
        bucket_order = np.argsort(buckets)
        starts = np.searchsorted(buckets[bucket_order], np.arange((1 << low_bits) + 1))
        probe_masks = [
            _build_probe_masks(low_bits, self._reach(table) - n)
            for n in range(self.cell_bits + 1)
        ]

        hits = []
        for query_id, code, vector in zip(*_to_numpy_arrays(queries, self.dimension)):
            query_cell, bucket = divmod(
                int(_extract_code_substring(code, table)), 1 << low_bits
            )
            probe_buckets = bucket ^ probe_masks[(query_cell ^ cell).bit_count()]
            candidates = bucket_order[
                _concat_ranges(starts[probe_buckets], starts[probe_buckets + 1])
            ]
            candidates = candidates[
                (hamming_distance(codes[candidates], code) <= self.radius)
                & (ids[candidates] != query_id)
            ]
            for prev_table in range(table):
                distances = np.bitwise_count(
                    _extract_code_substring(codes[candidates] ^ code, prev_table)
                )
                candidates = candidates[distances > self._reach(prev_table)]
            scores = np.einsum("ij,j->i", vectors[candidates], vector)
            top_k = _top_k_indices(ids[candidates], scores, self.k)
            candidates = candidates[top_k]
            scores = scores[top_k]
            hits.append(
                (
                    query_id,
                    ids[candidates],
                    scores,
                    hamming_distance(codes[candidates], code),
                )
            )
        return _build_hits_table(hits)

    def _reach(self, table: int) -> int:
        """Return a table's probe radius r. Over all tables, the sum of r + 1 is `radius` + 1."""
        return (self.radius - table) // _NUM_HASH_TABLES


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors. Float32 vectors are not upcast, which halves storage and shuffle size."""
    vectors_df = df.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    if dict(vectors_df.dtypes)["vector"] != "array<float>":
        vectors_df = vectors_df.withColumn(
            "vector", col("vector").cast("array<double>")
        )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors_df.dropna().filter(
        is_finite & exists("vector", lambda component: component != 0)
    )


def _encode_vectors(df: DataFrame, codebook: Codebook) -> DataFrame:
    encode_udf = arrow_udf(lambda vectors: codebook.encode(vectors), "bigint")
    valid_df = _filter_valid_vectors(df).filter(
        F.size("vector") == len(codebook.centre)
    )
    return materialize(valid_df.withColumn("code", encode_udf("vector")))


def _explode_by_hash_table(df: DataFrame, cell_bits: int) -> DataFrame:
    """Emit each row once per hash `table`, with the `cell` that its substring maps to."""

    def get_cell(table: int) -> Column:
        shifted_code = shiftrightunsigned(
            "code", (table + 1) * _SUBSTRING_BITS - cell_bits
        )
        return shifted_code.bitwiseAND((1 << cell_bits) - 1)

    cells = array(*map(get_cell, range(_NUM_HASH_TABLES)))
    return df.select("*", posexplode(cells).alias("table", "cell"))


def _rank_top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    pairs = hits_df.groupBy("query_id", "vec_id")
    pairs = pairs.agg(
        F.max("score").alias("score"), F.min("distance").alias("distance")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    query_ids, query_codes, query_vectors = _to_numpy_arrays(queries, dimension)
    for batch in batches:
        ids, codes, vectors = _to_numpy_arrays(batch, dimension)
        hits = []
        for query_id, code, scores in zip(
            query_ids, query_codes, query_vectors @ vectors.T
        ):
            candidates = np.flatnonzero(ids != query_id)
            top_k = candidates[_top_k_indices(ids[candidates], scores[candidates], k)]
            hits.append(
                (
                    query_id,
                    ids[top_k],
                    scores[top_k],
                    hamming_distance(codes[top_k], code),
                )
            )
        yield from _build_hits_table(hits).to_batches()


def _to_numpy_arrays(
    batch: pa.Table | pa.RecordBatch, dimension: int
) -> tuple[np.ndarray, ...]:
    return (
        batch["vec_id"].to_numpy(),
        batch["code"].to_numpy(),
        to_normalized_matrix(batch["vector"], dimension),
    )


def _extract_code_substring(codes: np.ndarray, table: int) -> np.ndarray:
    return (codes >> table * _SUBSTRING_BITS) & ((1 << _SUBSTRING_BITS) - 1)


def _build_probe_masks(num_bits: int, max_set_bits: int) -> np.ndarray:
    return np.flatnonzero(
        np.bitwise_count(np.arange(1 << num_bits)).astype(int) <= max_set_bits
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into one array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` distinct ids, by descending score, then ascending id."""
    indices, scores = [], scores.copy()
    while len(indices) < k and (max_score := scores.max(initial=-np.inf)) > -np.inf:
        tied = np.flatnonzero(scores == max_score)
        indices.append(tied[ids[tied].argmin()])
        scores[ids == ids[indices[-1]]] = -np.inf
    return np.array(indices, np.intp)


def _build_hits_table(hits: list[tuple]) -> pa.Table:
    rows = [
        (query_id, *hit) for query_id, *hit_columns in hits for hit in zip(*hit_columns)
    ]
    dtypes = [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"), ("distance", "i8")]
    records = np.array(rows, dtypes)
    return pa.table({name: records[name] for name, _ in dtypes})
