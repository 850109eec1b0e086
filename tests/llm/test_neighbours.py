"""Tests for approximate nearest neighbour search: Hamming radius coverage and recall."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from callgauge.llm.binary_codes import CODE_BITS, Codebook
from callgauge.llm.neighbours import VectorIndex
from callgauge.llm.queries import nearest_vectors
from callgauge.sources.tables import read_raw_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_records, rows_of

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, EMBEDDING_SCHEMA))


def cosine(left, right) -> float:
    return np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right)


def reference_nearest_neighbours(
    vectors: dict, query_id: int, candidates
) -> list[tuple]:
    ranked = sorted(
        (-cosine(vectors[query_id], vectors[n]), n) for n in candidates if n != query_id
    )
    return [(query_id, rank, n) for rank, (_, n) in enumerate(ranked[:5], 1)]


@pytest.fixture(scope="module")
def cloud(spark):
    """Return random vectors, a third of which are identical, and their index."""
    matrix = np.random.default_rng(1).standard_normal((600, 80))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    return vectors, VectorIndex.build(
        make_embeddings_df(spark, vectors.items()), sample_rows=300
    )


@pytest.mark.parametrize(("radius", "slice_rows"), [(26, None), (1, 40), (64, 100)])
def test_search_ranks_exactly_the_codes_within_radius(spark, cloud, radius, slice_rows):
    vectors, index = cloud
    codes = dict(rows_of(index.entries, "vec_id", "code"))
    query_ids = range(0, 600, 25)
    expected = []
    for query_id in query_ids:
        distances = {
            n: ((code ^ codes[query_id]) % 2**64).bit_count()
            for n, code in codes.items()
        }
        effective_radius = next(
            r
            for r in range(radius, 99, 8)
            if sum(d <= r for d in distances.values()) > 5
        )
        expected += reference_nearest_neighbours(
            vectors, query_id, (n for n in codes if distances[n] <= effective_radius)
        )
    queries_df = make_embeddings_df(spark, [(n, vectors[n]) for n in query_ids])
    result_df = index.search(queries_df, radius=radius, slice_rows=slice_rows)
    assert sorted(rows_of(result_df, "query_id", "rank", "vec_id")) == expected


def test_radius_calibration_is_robust_to_duplicate_vectors(spark, cloud):
    vectors, index = cloud
    query_ids = [n for n in range(150) if n % 3]
    queries_df = make_embeddings_df(spark, [(n, vectors[n]) for n in query_ids])
    first_sampled_df = (
        index.entries.orderBy(xxhash64(lit(0), "code")).limit(1).drop("vec_id")
    )
    duplicates_df = spark.range(1000, 1300).toDF("vec_id").crossJoin(first_sampled_df)
    skewed_index = VectorIndex(
        index.codebook, index.entries.unionByName(duplicates_df).checkpoint(), 900
    )
    indexed_vectors = dict(rows_of(skewed_index.entries, "vec_id", "vector"))
    expected = {
        (q, n)
        for q in query_ids
        for _, _, n in reference_nearest_neighbours(indexed_vectors, q, indexed_vectors)
    }
    actual = set(rows_of(skewed_index.search(queries_df), "query_id", "vec_id"))
    assert len(actual & expected) / len(expected) > 0.95

    single_entry_index = VectorIndex(
        index.codebook, index.entries.filter("vec_id = 1"), 1
    )
    assert single_entry_index.calibrate_radius() == CODE_BITS


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(2)
    rotation = np.linalg.qr(rng.standard_normal((64, 64))).Q
    points = np.sign(rng.standard_normal((500, 64))) @ rotation / 8
    codebook = Codebook.learn(points)
    assert codebook.rotation.T @ codebook.rotation == pytest.approx(
        np.eye(64), abs=1e-9
    )
    assert (
        np.abs((points - codebook.centre) @ codebook.rotation).mean()
        > 1.05 * np.abs(points).mean()
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1e300, 0]),
        (3, [-1e-300, 0]),
        (3, [0, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 2, 3]]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
        )
    )
    assert rows_of(VectorIndex.build(df).search(df)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        VectorIndex.build(make_embeddings_df(spark, []))
        .search(make_embeddings_df(spark, [(1, [1])]))
        .isEmpty()
    )


def test_recall_on_sample_embeddings(spark, sample):
    vectors = dict(
        rows_of(read_raw_table(spark, sample, "embeddings"), "vec_id", "embedding")
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    expected = {
        (q, n)
        for q in query_ids
        for _, _, n in reference_nearest_neighbours(vectors, q, vectors)
    }
    rows = collect_records(nearest_vectors(spark, sample))
    assert len(rows) == len(expected)
    assert len(
        expected & {(row["query_id"], row["vec_id"]) for row in rows}
    ) >= 0.9 * len(expected)
    exact_scores = [
        cosine(vectors[row["query_id"]], vectors[row["vec_id"]]) for row in rows
    ]
    assert [row["score"] for row in rows] == pytest.approx(exact_scores, abs=1e-14)


def test_float_vectors_are_stored_as_floats_and_scored_as_doubles(spark):
    vectors = np.random.default_rng(5).standard_normal((60, 8)).tolist()
    edge_cases = [
        [3e38] * 8,
        [1e-44] * 8,
        [float("nan")] * 8,
        [float("inf")] * 8,
        [None] * 8,
        None,
    ]
    float_df = spark.createDataFrame(
        enumerate(vectors + edge_cases), "vec_id bigint, embedding array<float>"
    )
    double_df = float_df.withColumn(
        "embedding", float_df["embedding"].cast("array<double>")
    )
    index = VectorIndex.build(float_df)
    assert (dict(index.entries.dtypes)["vector"], index.size) == ("array<float>", 62)
    expected_df = VectorIndex.build(double_df).search(double_df, radius=64)
    assert sorted(rows_of(index.search(float_df, radius=64))) == sorted(
        rows_of(expected_df)
    )
