"""Tests that line deduplication removes exactly the blocks found in earlier documents."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from callgauge.llm.line_dedup import (
    BEYOND_CHANCE,
    MIN_BLOCK_CHARS,
    remove_repeated_blocks,
)
from callgauge.llm.patience import align, find_common_blocks
from callgauge.llm.queries import deduplicated_lines
from callgauge.llm.rows import read_documents
from callgauge.operators.joins import BROADCAST_BYTES_SETTING, join_lookup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, rows_of

A, B, C, D, E = (generate_text(seed, 10) for seed in range(20, 25))
VERSE = ["Roses are red,", "", "violets are blue,", "ok"]


def deduplicate_blocks(spark, *docs: list[str]) -> list[list[str]]:
    df = make_documents_df(
        spark, reversed([(n, "\n".join(lines)) for n, lines in enumerate(docs)])
    )
    return [
        row["text"].split("\n")
        for row in collect_records(remove_repeated_blocks(df).sort("doc_id"))
    ]


def test_alignment_prefers_unique_lines_over_longer_match():
    assert align("xu...y", "z...uw") == [(1, 4)]
    assert align("xa..by", "za..bw") == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert align("x..y", "z..w") == [(1, 1), (2, 2)]
    assert align("", "ab") == []


def test_alignments_are_monotonic_and_blocks_cover_all_shared_lines():
    rng = random.Random(1)
    for _ in range(500):
        left, right = (
            "".join(rng.choices("abcdefgh", k=rng.randint(0, 14))) for _ in "lr"
        )
        matches, blocks = align(left, right), list(find_common_blocks(left, right))
        assert all(left[i] == right[j] for i, j in matches)
        assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))
        assert all(left[block.start : block.stop] in right for block in blocks)
        assert set().union(*blocks) == {
            i for i, line in enumerate(left) if line in right
        }


def test_removes_copied_moved_and_repeated_blocks_from_later_documents(spark):
    docs = [[A, B, C], [A, B, C], [C, D, f"  {A}\r"], [E, B, "new", B, D]]
    assert deduplicate_blocks(spark, *docs) == [[A, B, C], [""], [D], [E, "new"]]


def test_removes_short_lines_only_as_block_matched_by_rarest_line(spark):
    docs = [["ok", A, "Roses are red,"], [B, *VERSE], [C, *VERSE, D], ["ok", E, E]]
    assert deduplicate_blocks(spark, *docs) == [docs[0], docs[1], [C, D], docs[3]]


def test_removes_block_whose_lines_first_appear_in_different_documents(spark):
    menu = [f"menu entry {n}" for n in range(20)]
    earlier_docs = [[generate_text(200 + n, 8), line] for n, line in enumerate(menu)]
    assert deduplicate_blocks(spark, *earlier_docs, menu, menu, [A, *menu, B]) == [
        *earlier_docs,
        menu,
        [""],
        [A, B],
    ]


def test_block_deduplication_matches_brute_force(spark):
    rng = random.Random(3)
    line_pool = ["", "a", "bb", *(letter * rng.randint(5, 9) for letter in "cdef"), A]
    docs = [[f"{n}", *rng.choices(line_pool, k=rng.randint(1, 40))] for n in range(150)]
    counts = Counter(line for lines in docs for line in lines)
    frequent = {
        x
        for x in counts
        if counts[x] >= BEYOND_CHANCE * max(counts.total() / 2 ** len(x), 1)
    }
    seen, expected = set(), []
    for lines in docs:
        blocks = {
            (i, j): tuple(lines[i:j]) for i, j in combinations(range(len(lines) + 1), 2)
        }
        eligible = {
            span: block
            for span, block in blocks.items()
            if len("".join(block)) >= MIN_BLOCK_CHARS
        }
        eligible |= {
            (n, n + 1): (line,) for n, line in enumerate(lines) if line in frequent
        }
        removed = {
            n for span, block in eligible.items() if block in seen for n in range(*span)
        }
        expected.append([line for n, line in enumerate(lines) if n not in removed])
        seen.update(eligible.values())
    assert deduplicate_blocks(spark, *docs) == expected


def test_empties_short_document_contained_in_earlier_document(spark):
    originals = [["So it is."], [A, "to", "", "fro", B]]
    duplicates = [["So it is."], ["to", "", "fro"], ["fro"]]
    others = [["fro", "to"], ["So it is.", C]]
    assert deduplicate_blocks(spark, *originals, *duplicates, *others) == [
        *originals,
        [""],
        [""],
        [""],
        *others,
    ]


def test_removes_short_line_far_above_expected_frequency(spark):
    docs = [["And.", generate_text(300 + n, 8), "Share this page"] for n in range(40)]
    assert deduplicate_blocks(spark, *docs) == [
        docs[0],
        *(lines[:2] for lines in docs[1:]),
    ]


def test_keeps_common_block_only_in_first_document(spark, as_if_large):
    docs = [[generate_text(100 + n, 8), A, B] for n in range(60)]
    assert deduplicate_blocks(spark, *docs) == [
        docs[0],
        *(lines[:1] for lines in docs[1:]),
    ]


def test_aligns_long_document_without_truncation(spark):
    lines = [f"{n} {A}" for n in range(30_000)]
    assert deduplicate_blocks(spark, lines, [B, *lines[::-1], C]) == [lines, [B, C]]


def test_handles_large_documents_overlapping_thousands_of_small_documents(spark):
    first, later = (
        [f"{name} {n} {A}" for n in range(6000)] for name in ("first", "later")
    )
    small_docs = [[*first[n : n + 2], *later[n : n + 2]] for n in range(0, 6000, 2)]
    expected = [first, *(lines[2:] for lines in small_docs), [B]]
    assert deduplicate_blocks(spark, first, *small_docs, [*later, B]) == expected


def test_large_document_is_trimmed_before_candidate_join(spark, configure, monkeypatch):
    joined_line_counts = []

    def join_spy(df, *args):
        if "hashes" in df.columns:
            joined_line_counts.append(df.agg(F.sum(size("hashes"))).first()[0])
        return join_lookup(df, *args)

    configure(BROADCAST_BYTES_SETTING, 0)
    monkeypatch.setattr("callgauge.llm.line_dedup.join_lookup", join_spy)
    large_doc = [f"{n} {A}" for n in range(500)]
    small_docs = [[line] for line in large_doc]
    assert deduplicate_blocks(spark, *small_docs, [*large_doc, B]) == [*small_docs, [B]]
    assert max(joined_line_counts) <= 3 * len(large_doc)


def test_edge_case_texts_are_unchanged_except_duplicate_with_null_id(spark):
    rows = collect_records(
        remove_repeated_blocks(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        )
    )
    expected = [
        (n, "" if (n, text) == (None, generate_text(1, 60)) else text)
        for n, text, *_ in EDGE_CASE_ROWS
    ]
    assert [(row["doc_id"], row["text"]) for row in rows] == expected
    removed = [
        (row["removed_lines"], row["removed_chars"])
        for row in rows
        if row["removed_lines"]
    ]
    assert removed == [([0], len(generate_text(1, 60)))]
    assert_conflicting_columns_unchanged(rows)
    assert remove_repeated_blocks(make_documents_df(spark, [])).isEmpty()


def test_removes_long_duplicate_lines_and_keeps_new_lines_in_sample(spark, sample):
    results = dict(rows_of(deduplicated_lines(spark, sample), "doc_id", "text"))
    seen, num_changed = set(), 0
    for doc_id, text in sorted(
        rows_of(read_documents(spark, sample), "doc_id", "text")
    ):
        before, after = (
            [x.strip(" \t\r") for x in t.split("\n")] for t in (text, results[doc_id])
        )
        new_lines = [line for line in before if line and line not in seen]
        assert [line for line in after if line and line not in seen] == new_lines
        assert not any(len(line) >= MIN_BLOCK_CHARS and line in seen for line in after)
        num_changed += before != after
        seen.update(before)
    assert num_changed > 50
