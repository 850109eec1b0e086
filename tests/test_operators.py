"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct, when

from callgauge.operators import joins, percentiles, sampling
from callgauge.operators.groups import with_rank, with_share
from callgauge.operators.hierarchy import find_roots
from callgauge.operators.percentiles import exact_percentiles
from callgauge.operators.series import fill_gaps, label_runs
from callgauge.operators.sketches import (
    estimate_percentiles_from_sketches,
    build_sketches,
)
from callgauge.operators.templates import match_templates
from callgauge.operators.timeline import distance_to_nearest, find_sliding_window_peaks
from tests.support import NOON, index_by_key, collect_records, rows_of

MICROSECOND = timedelta(microseconds=1)


def reference_percentile(values: list[int], percent: int) -> int | None:
    return (
        sorted(values)[max((len(values) * percent + 50) // 100, 1) - 1]
        if values
        else None
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.DEFAULT_BROADCAST_BYTES, 0])
def test_exact_percentiles_over_full_int64_range(spark, configure, broadcast_bytes):
    configure(joins.BROADCAST_BYTES_SETTING, broadcast_bytes)
    rng = random.Random(1)
    groups = {
        "small": [rng.randrange(50) for _ in range(333)],
        "wide": [rng.randrange(2 ** rng.randrange(1, 63)) for _ in range(500)],
        "huge and close": [2**62 + rng.randrange(999) for _ in range(400)]
        + [2**62 + 2**52],
        "extremes": [-(2**63), -7, -6, -5, -1, 0, 65_535, 65_536, 2**63 - 2, 2**63 - 1],
        "some nulls": [None, 5, None, 70_000, 70_001, 70_002, 70_003],
        "only nulls": [None, None],
        None: [2**40 + step for step in range(30)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percents = {"p0": 0, "p30": 30, "p50": 50, "median": 50, "p95": 95, "p100": 100}
    df = spark.createDataFrame(rows, "key string, time bigint")

    actual = index_by_key(exact_percentiles(df, ["key"], "time", percents), "key")

    assert len(actual) == len(groups)
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected = {
            name: reference_percentile(non_null, percent)
            for name, percent in percents.items()
        }
        counts = {"row_count": len(values), "value_count": len(non_null)}
        assert actual[key,] == {"key": key, **counts, **expected}


@pytest.mark.parametrize("task_bytes", [8, 64 * 1024, 1 << 30])
def test_subset_percentiles_match_reference_across_skew_thresholds(
    spark, monkeypatch, task_bytes
):
    monkeypatch.setattr(percentiles, "_TASK_BYTES", task_bytes)
    rng = random.Random(2)
    groups = {
        "ties": [rng.randrange(50) for _ in range(333)],
        "wide": [rng.randrange(2 ** rng.randrange(1, 63)) for _ in range(500)],
        "extremes": [-(2**63), -7, -1, 0, 65_535, 65_536, 2**63 - 2, 2**63 - 1] * 2,
        "only nulls": [None] * 9,
        None: [None, 5, 70_000, 70_001, 70_002] * 6,
    }
    kinds = (None, 0, 1, 2)
    rows = [
        (key, rng.choice(kinds), value)
        for key, values in groups.items()
        for value in values
    ]
    rows.append(("in no subset", None, 1))
    kinds_by_subset = {"low": (0, 1), "high": (1, 2), "absent": (3,)}
    percents = {"p0": 0, "p95": 95}
    subset_filters = {
        subset: col("kind").isin(*subset_kinds)
        for subset, subset_kinds in kinds_by_subset.items()
    }
    df = spark.createDataFrame(rows, "key string, kind int, time bigint")

    actual = index_by_key(
        exact_percentiles(df, ["key"], "time", percents, subset_filters), "key"
    )

    assert len(actual) == len(groups) + 1
    for (key,), row in actual.items():
        expected = {"key": key}
        for subset, subset_kinds in kinds_by_subset.items():
            values = [
                value
                for group, kind, value in rows
                if group == key and kind in subset_kinds
            ]
            non_null = [value for value in values if value is not None]
            expected |= {
                f"{subset}_row_count": len(values),
                f"{subset}_value_count": len(non_null),
            }
            for name, percent in percents.items():
                expected[f"{subset}_{name}"] = reference_percentile(non_null, percent)
        assert row == expected


def test_rejects_percentile_above_100(spark):
    with pytest.raises(ValueError, match="between 0 and 100"):
        exact_percentiles(spark.range(1), [], "id", {"p": 101})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, configure, how):
    keys = ["hot"] * 300 + [None] * 100 + ["cold", "unknown"] + ["hot but unknown"] * 90
    df = spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 0), ("hot", 1), (None, 1), ("cold", 0), ("unused", 0)],
        "key string, least int",
    )

    def run_join():
        return joins.join_lookup(df, lookup_df, ["key"], how, col("n") >= col("least"))

    broadcast_rows = rows_of(run_join())
    configure(joins.BROADCAST_BYTES_SETTING, 0)
    configure(joins.SLICE_ROWS_SETTING, 20)
    assert broadcast_rows and rows_of(run_join()) == broadcast_rows


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure(joins.BROADCAST_BYTES_SETTING, 0)
    configure(joins.SLICE_ROWS_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        (col("id") < 0).alias("key")
    )
    lookup_df = spark.createDataFrame([(False, "x")], "key boolean, label string")

    partition_ids_df = joins.join_lookup(duplicates_df, lookup_df, ["key"]).select(
        spark_partition_id()
    )

    rows_per_partition = Counter(rows_of(partition_ids_df))
    assert rows_per_partition.total() == 6400
    assert max(rows_per_partition.values()) < 6400 / 4


def test_salted_join_distributes_key_skewed_by_row_size(spark, configure):
    configure(joins.BROADCAST_BYTES_SETTING, 0)
    configure(joins.SLICE_BYTES_SETTING, 50_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    wide_flag = col("id") % 2 == 0
    body = struct("id", when(wide_flag, lit("x" * 10_000)).alias("text"))
    df = spark.range(400).select(wide_flag.alias("wide"), body.alias("body"))
    lookup_df = spark.createDataFrame([(False,), (True,)], "wide boolean")

    partition_ids_df = joins.join_lookup(df, lookup_df, ["wide"]).select(
        "wide", spark_partition_id()
    )

    rows_per_partition = Counter(rows_of(partition_ids_df))
    assert rows_per_partition.total() == 400
    assert [n for (is_wide, _), n in rows_per_partition.items() if not is_wide] == [200]
    assert max(n for (is_wide, _), n in rows_per_partition.items() if is_wide) < 200 / 4


def test_find_roots_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {f"n{depth}": f"n{depth + 1}" for depth in range(70)} | {"n70": None}
    parents |= {"a": "b", "b": "c", "c": "a", "into loop": "a", "self": "self"}
    parents |= {"orphan": "unlisted", "grandchild": "orphan"}
    edges_df = spark.createDataFrame(list(parents.items()), "id string, parent string")

    roots = dict(rows_of(find_roots(edges_df, "id", "parent")))

    assert roots == (
        {f"n{depth}": "n70" for depth in range(71)}
        | {node: node for node in ("a", "b", "c", "into loop", "self")}
        | {"orphan": "unlisted", "grandchild": "unlisted"}
    )


def test_ties_share_a_rank_and_null_keys_form_a_group(spark):
    df = spark.createDataFrame(
        [(None, 4), (None, 4), (None, 2), ("a", 1)], "k string, n bigint"
    )
    assert rows_of(with_share(with_rank(df, ["k"], "n"), ["k"], "n")) == [
        ("a", 1, 1, 1, 1.0),
        (None, 2, 3, 3, 0.2),
        (None, 4, 3, 1, 0.4),
        (None, 4, 3, 1, 0.4),
    ]


def test_labels_consecutive_runs_and_fills_gaps(spark):
    rows = [(None, 2, 5), (None, 3, 6), (None, 5, 7)]
    counts_df = spark.createDataFrame(rows, "k int, at int, n int")
    runs_df = label_runs(counts_df, ["k"], "at").groupBy("run").count()
    assert rows_of(runs_df, "count") == [(1,), (2,)]
    filled_df = fill_gaps(counts_df, ["k"], "at", "n", last=lit(6), first=lit(1))
    assert rows_of(filled_df, "at", "n") == [
        (1, 0),
        (2, 5),
        (3, 6),
        (4, 0),
        (5, 7),
        (6, 0),
    ]


def make_bucket_boundary_events(count: int) -> list[tuple]:
    rng = random.Random(count)
    event_keys = {
        (
            rng.choice(["a", None]),
            rng.choice([1, 2, None]),
            NOON
            + timedelta(seconds=rng.randrange(-70, 70))
            + rng.randrange(-1, 2) * MICROSECOND,
        )
        for _ in range(count)
    }
    return [
        (*event_key, rng.randrange(1, 4)) for event_key in sorted(event_keys, key=repr)
    ]


@pytest.mark.parametrize("busyness", [1, 300])
def test_sliding_window_peaks_match_reference(spark, busyness):
    events = [(*event, n * busyness) for *event, n in make_bucket_boundary_events(500)]
    df = spark.createDataFrame(
        events, "key string, day int, ts timestamp_ntz, n bigint"
    )
    window_seconds = {"short": 1, "long": 60}

    actual = index_by_key(
        find_sliding_window_peaks(df, ["key"], "day", "ts", "n", window_seconds),
        "key",
        "day",
    )

    def sum_window(key, end, seconds):
        start = end - timedelta(seconds=seconds)
        return sum(
            n
            for event_key, _, ts, n in events
            if event_key == key and start < ts <= end
        )

    assert set(actual) == {event[:2] for event in events}
    for (key, day), row in actual.items():
        group_events = [event for event in events if event[:2] == (key, day)]
        assert row["n"] == sum(n for *_, n in group_events)
        for name, seconds in window_seconds.items():
            expected_peak = min(
                (-sum_window(key, ts, seconds), ts) for _, _, ts, _ in group_events
            )
            assert (-row[name], row[f"{name}_at"]) == expected_peak


def test_distance_to_nearest_matches_reference(spark):
    events = [*make_bucket_boundary_events(200), ("a", 1, None, 1)]
    df = spark.createDataFrame(
        events, "key string, kind int, ts timestamp_ntz, n bigint"
    )
    tolerance = timedelta(seconds=2)

    actual = collect_records(
        distance_to_nearest(df, ["key"], "ts", {"gap": col("kind") == 1}, tolerance)
    )

    assert len(actual) == len(events)
    for row in actual:
        gaps = [
            abs(ts - row["ts"])
            for key, kind, ts, _ in events
            if (key, kind) == (row["key"], 1) and ts and row["ts"]
        ]
        assert row["gap"] == min(
            (gap // MICROSECOND for gap in gaps if gap <= tolerance), default=None
        )


def test_stratified_sample_depends_on_seed_but_not_row_order_or_cutoffs(
    spark, monkeypatch
):
    rows = [(n % 3 or None, n % 700) for n in range(6000)] + [(9, 1), (9, 1), (9, None)]

    def draw_sample(
        input_rows: list[tuple], num_partitions: int, seed: int
    ) -> list[tuple]:
        df = spark.createDataFrame(input_rows, "stratum int, item int").repartition(
            num_partitions
        )
        sample_df = sampling.stratified_sample(df, ["stratum"], 5, seed)
        return rows_of(sample_df, "stratum", "draw_number", "stratum_rows", "item")

    sample = draw_sample(rows, 1, seed=7)
    assert [row[:3] for row in sample] == [
        (stratum, draw_number, size)
        for stratum, size in ((1, 2000), (2, 2000), (9, 3), (None, 2000))
        for draw_number in range(1, min(size, 5) + 1)
    ]
    assert draw_sample(rows[::-1], 5, seed=7) == sample
    assert draw_sample(rows, 1, seed=8) != sample
    monkeypatch.setattr(sampling, "_BUCKETS_PER_DRAW", 1)
    assert draw_sample(rows, 1, seed=7) == sample


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    # In each of 400 strata, 100 of the 300 rows are duplicates of item 99.
    df = spark.range(400 * 300).selectExpr(
        "id div 300 AS k", "greatest(id % 300, 99) AS item"
    )
    items = [
        row["item"]
        for row in collect_records(sampling.stratified_sample(df, ["k"], 10, seed=1))
    ]
    assert len(items) == 4000
    assert items.count(99) / 4000 == pytest.approx(1 / 3, abs=0.025)
    assert sum(item >= 200 for item in items) / 4000 == pytest.approx(1 / 3, abs=0.025)


def test_sketches_stay_compact_and_merge_within_error_bound(spark):
    values = [number**3 for number in range(1, 100_001)]
    df = spark.range(1, 100_001).select(
        lit("k").alias("key"),
        (col("id") % 7).alias("day"),
        expr("id * id * id AS time"),
    )
    sketches_df = build_sketches(df, ["key", "day"], "time")
    assert all(len(buckets) < 3000 for (buckets,) in rows_of(sketches_df, "buckets"))
    assert rows_of(
        estimate_percentiles_from_sketches(sketches_df, ["key"], {"p50": 50, "p95": 95})
    ) == [
        (
            "k",
            len(values),
            pytest.approx(reference_percentile(values, 50), rel=0.0075),
            pytest.approx(reference_percentile(values, 95), rel=0.0075),
        )
    ]


def test_paths_match_most_specific_template(spark):
    templates = ["/a/{id}", "/a/new", "/{area}/x", "/é/{id}", "/slash/", ""]
    expected = {
        "/a/17": "/a/{id}",
        "  /A/NEW// ?q=/1": "/a/new",
        "/a/x": "/a/{id}",
        "/b/x": "/{area}/x",
        "/a/{other}": "/a/{id}",
        "/a/ /": "/a/{id}",
        "/a/new\n": "/a/{id}",
        "/é/1": "/é/{id}",
        "///": "",
        "/É/1": None,
        "//x": None,
        "/a": None,
        "/a/1/2": None,
        "/slash/": None,
    }
    paths_df = spark.createDataFrame([(path,) for path in expected], "path string")
    templates_df = spark.createDataFrame(
        [(template,) for template in templates], "template string"
    )
    assert dict(rows_of(match_templates(paths_df, "path", templates_df))) == expected


def test_broadcast_size_estimate_includes_nested_values(spark, configure):
    configure(joins.BROADCAST_BYTES_SETTING, 1000)
    schema = "parts array<struct<blob: binary>>"
    assert joins.fits_broadcast(
        spark.createDataFrame([([(b"x" * 400,)],), (None,)], schema)
    )
    assert not joins.fits_broadcast(
        spark.createDataFrame([([(b"x" * 400,)] * 3,)], schema)
    )
