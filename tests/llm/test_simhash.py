"""Tests for SimHash fingerprints, edges and groups against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from callgauge.llm.components import connected_components
from callgauge.llm.queries import near_duplicate_groups
from callgauge.llm.rows import read_documents
from callgauge.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, rows_of

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + 4]).encode(), 42):064b}"
        for i in starts
    ]
    bit_counts = (column.count("1") for column in zip(*hashes))
    return sum(
        (2 * count > len(hashes)) << (63 - pos) for pos, count in enumerate(bit_counts)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def near_duplicate_components(fingerprints: Iterable[int]) -> dict[int, frozenset]:
    nodes = set(fingerprints)
    edges = (
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= 4
    )
    return reference_components(nodes, edges)


def reference_groups(rows: Iterable[tuple]) -> Counter:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = near_duplicate_components(value for _, value in fingerprints)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (n for n, v in fingerprints if n is not None and v in groups[value]),
            default=None,
        )

    return Counter(
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    )


def test_sample_groups_match_brute_force(spark, sample):
    rows = rows_of(near_duplicate_groups(spark, sample))
    assert all(re.fullmatch("[0-9a-f]{16}", hex_hash) for _, hex_hash, _ in rows)
    assert any(doc_id != component for doc_id, _, component in rows)
    expected = reference_groups(
        rows_of(read_documents(spark, sample), "doc_id", "text")
    )
    assert (
        Counter((n, int(hex_hash, 16), component) for n, hex_hash, component in rows)
        == expected
    )


def test_edge_case_rows_are_grouped_by_text(spark):
    rows = rows_of(
        group_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        )
    )
    actual = Counter(
        (n, value & UINT64_MASK, component) for n, value, component in rows
    )
    assert actual == reference_groups(EDGE_CASE_ROWS)


@pytest.mark.parametrize(("blocks", "slice_size"), [(None, 1024), (5, 7), (7, 40)])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, blocks, slice_size):
    rng, fingerprints = random.Random(1), set()
    for cluster_size in (250, 30, 2, 2, 2, 2, 2, 2):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(1, 4)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows_of(
        link_fingerprints(fingerprints_df, blocks=blocks, slice_size=slice_size)
    )
    assert reference_components(fingerprints, edges) == near_duplicate_components(
        fingerprints
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    assert 1023 <= link_fingerprints(cluster_df).count() < 5 * 1024


def test_skips_cross_slice_comparisons_for_already_connected_cluster(spark):
    cluster_df = spark.range(4096).toDF("fingerprint")
    assert link_fingerprints(cluster_df, slice_size=128).count() == 4095


def test_outlier_connects_to_sliced_cluster_through_its_only_neighbour(spark):
    outliers = [n * 25 + (0b1111 << 13 + n) for n in range(0, 40, 4)]
    fingerprints = [*range(1024), *outliers, 0b11111 << 56]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    groups = reference_components(
        fingerprints, rows_of(link_fingerprints(fingerprints_df, slice_size=32))
    )
    assert groups[0] == set(fingerprints[:-1])


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(200, 260)),
        (700, 700),
        (500, 200),
    ]
    groups = reference_components({node for edge in edges for node in edge}, edges)
    roots_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert sorted(rows_of(roots_df)) == sorted(
        (n, min(g)) for n, g in groups.items() if n != min(g)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_large):
    near_duplicate = (9, generate_text(4, 80_000).replace(" ", " edited ", 1))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, near_duplicate])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = collect_records(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in rows) == {1: 2, 2: 1, None: 1, 5: 1, -6: 1}
    assert_conflicting_columns_unchanged(rows)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
