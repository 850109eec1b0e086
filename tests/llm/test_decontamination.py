"""Tests for inverted-index decontamination against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from callgauge.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    measure_contamination,
)
from callgauge.llm.postings import find_phrases, write_postings
from callgauge.llm.queries import benchmark_contamination
from callgauge.sources.tables import read_raw_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    assert_no_python_udfs,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, rows_of

BENCHMARK_TEXT = "one two three four five six seven eight nine ten"


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(docs, items) -> list[tuple]:
    """Return each document's ID, word count, matched word count and matched benchmark item IDs."""
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in docs:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), tuple(sorted(matched_ids)))
        )
    return results


def test_sample_contamination_matches_brute_force(spark, sample):
    docs = rows_of(read_raw_table(spark, sample, "documents"), "doc_id", "text")
    items = rows_of(read_raw_table(spark, sample, "benchmark"), "item_id", "text")
    expected = []
    for doc_id, n_words, n_hit, ids in reference_contamination(docs, items):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(ids), digest, n_hit > 0))
    result_df = benchmark_contamination(spark, sample)
    assert_no_python_udfs(result_df)
    assert any(row[-1] for row in expected)
    assert sorted(rows_of(result_df.drop("n_near_items"))) == sorted(expected)


def test_edge_cases_and_two_word_vocabulary_match_brute_force(spark):
    rng = random.Random(3)
    random_texts = [
        " ".join(rng.choices("ab", k=rng.randint(1, 200))) for _ in range(30)
    ]
    docs = [*EDGE_CASE_ROWS, *enumerate(random_texts, 100), (200, "a " * 300)]
    items = [
        *((n, text[:25]) for n, text in enumerate(random_texts[:4], 20)),
        (1, generate_text(2, 15)),
        (1, generate_text(2, 15)),
        (1, "ÉMILE!"),
        (2, " ".join(generate_text(4, 80_000).split()[-12:])),
        (None, generate_text(3, 10, "bb")),
        (3, None),
        (4, "?!"),
        (5, "a " * 11),
        (6, "émile"),
    ]
    rows = collect_records(
        measure_contamination(
            with_conflicting_columns(make_documents_df(spark, docs)),
            make_benchmark_df(spark, items),
        )
    )
    actual = [
        (r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in rows
    ]
    assert Counter(actual) == Counter(reference_contamination(docs, items))
    assert all(row["contaminated"] == (row["n_hit"] > 0) for row in rows)
    assert_conflicting_columns_unchanged(rows)


def test_small_insertions_and_swaps_are_near_matches(spark):
    texts = {
        1: f"so: {BENCHMARK_TEXT.upper()}.",
        2: BENCHMARK_TEXT.replace("five", "five x y"),
        3: BENCHMARK_TEXT.replace("five six", "six five"),
        4: BENCHMARK_TEXT.replace("five", "five x y z"),
        5: BENCHMARK_TEXT.replace("five", "x"),
    }
    matches_df = find_benchmark_matches(
        make_documents_df(spark, texts.items()),
        make_benchmark_df(spark, [(7, BENCHMARK_TEXT)]),
        slop=2,
    )
    assert rows_of(matches_df) == [
        (1, 7, 1, 10, True),
        (2, 7, 0, 11, False),
        (3, 7, 0, 9, False),
    ]


def test_full_index_supports_ad_hoc_phrase_queries(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, BENCHMARK_TEXT), (2, "ten one")])
    postings = write_postings(docs_df, str(tmp_path / "index"))
    phrases = [(1, ["nine", "ten"]), (2, ["ten", "nine"]), (3, ["eleven"])]
    matches_df = find_phrases(
        postings, spark.createDataFrame(phrases, ["phrase_id", "terms"])
    )
    assert rows_of(matches_df, "phrase_id", "first", "last") == [(1, 8, 9)]


def test_drops_all_contaminated_copies_and_preserves_clean_rows(spark, as_if_large):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rows = collect_records(
        drop_contaminated(
            docs_df, make_benchmark_df(spark, [(1, generate_text(1, 12))])
        )
    )
    expected = Counter(
        row[:2] for row in EDGE_CASE_ROWS if row[1] != generate_text(1, 60)
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == expected
    assert_conflicting_columns_unchanged(rows)


def test_empty_tables(spark):
    assert measure_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
