"""Tests for Kneser-Ney character n-gram models and language identification."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callgauge.llm.kneser_ney import (
    compute_code_lengths,
    count_ngrams,
    estimate_models,
    compute_surprisals,
)
from callgauge.llm.language import (
    drop_rejected,
    identify_languages,
    train_language_models,
)
from callgauge.llm.queries import document_languages
from callgauge.llm.rows import read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, rows_of

TRAINING_TEXTS = ["Abra, cadabra!", "a bar; a crab", generate_text(1, 30)]
CODE_POINTS = 0x110000


def trigrams(text: str) -> list[str]:
    padded = "\1\1" + "".join(f"{word} " for word in re.findall("[a-z]+", text.lower()))
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / CODE_POINTS
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def fit_trigram_model(spark, max_ngrams):
    counts = count_ngrams(
        make_documents_df(spark, [(0, text) for text in TRAINING_TEXTS]), ["doc_id"], 3
    )
    return estimate_models(counts, ["doc_id"], 3, max_ngrams)[0,]


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(n, 50, lang), None, lang)
        for n in range(100)
        for lang in ("aa", "bb")
    ]
    return train_language_models(
        with_conflicting_columns(make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]))
    )


def test_code_lengths_match_reference_formulas(spark):
    texts = ["a cab, a BAR", "", "xyz abra", "12", generate_text(2, 9)]
    bits, symbol_counts = compute_code_lengths(
        [fit_trigram_model(spark, 10_000)], 3, pa.array(texts)
    )
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in trigrams(text))
    expected = [
        sum(-math.log2(reference_probability(counts, g)) for g in trigrams(t))
        for t in texts
    ]
    assert bits[:, 0] == pytest.approx(expected)
    assert list(symbol_counts) == [len(trigrams(text)) for text in texts]


def test_pruned_model_respects_max_ngrams_and_stays_normalized(spark):
    model = fit_trigram_model(spark, 60)
    assert 0 < len(model.shares.keys) <= 60
    ngrams = np.tile(np.array([ord("a"), ord(" "), 0], np.uint32), (CODE_POINTS, 1))
    ngrams[:, 2] = np.arange(CODE_POINTS)
    assert np.exp2(-next(compute_surprisals([model], ngrams))).sum() == pytest.approx(1)


def test_prunes_only_when_combined_model_size_exceeds_max_ngrams(spark):
    rows = [(n, generate_text(n, 50, "bb"), None, "bb") for n in range(30)]
    docs_df = make_documents_df(
        spark, [*rows, (30, "la la", None, "x"), (31, "no no", None, "y")]
    )

    def get_model_sizes(**options) -> list[int]:
        return [
            len(model.shares.keys)
            for model in train_language_models(docs_df, **options).models
        ]

    full_sizes = get_model_sizes()
    assert get_model_sizes(max_ngrams=sum(full_sizes)) == full_sizes
    assert get_model_sizes(max_ngrams=sum(full_sizes) - 7) == [
        full_sizes[0] - 7,
        *full_sizes[1:],
    ]


def test_large_alphabet_is_not_pruned_with_many_languages(spark):
    # Synthetic text with 3,000 distinct ideographs.
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    docs_df = make_documents_df(
        spark, [(0, text, None, "a"), *((n, "la", None, f"x{n}") for n in range(200))]
    )
    assert len(train_language_models(docs_df).models[0].shares.keys) == 4 * (
        len(text) + 1
    )


def test_accepts_known_languages_and_rejects_unknown_languages(spark, models):
    known = [
        (n, generate_text(n, 2 + n % 40, x), None, x)
        for n in range(500, 600)
        for x in ("aa", "bb")
    ]
    unknown = [
        (1, generate_text(1, 30, "cc")),
        (2, "The quick brown fox jumps over the lazy dog."),
    ]
    for row in collect_records(
        identify_languages(make_documents_df(spark, [*known, *unknown]), models)
    ):
        assert row["rejected"] == (row["lang"] is None) == (row["score"] < 0.5)
        assert row["lang_pred"] in ([row["lang"]] if row["lang"] else ["aa", "bb"])


def test_prediction_uses_full_text_of_long_document(spark, models):
    text = generate_text(1, 20_000, "aa") + " " + generate_text(2, 120_000, "bb")
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), models).first()[
            "lang_pred"
        ]
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, models):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (8, "12 + ́ ²")])
    )
    rows = collect_records(identify_languages(docs_df, models))
    non_alpha_rows = [
        row for row in rows if not any(map(str.isalpha, row["text"] or ""))
    ]
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in non_alpha_rows] == [
        ("und", 0, True)
    ] * 5
    assert all(
        r["lang_pred"] != "und" and 0 <= r["score"] <= 1
        for r in rows
        if r not in non_alpha_rows
    )
    accepted_rows = collect_records(drop_rejected(docs_df, models))
    assert [row["text"] for row in accepted_rows] == [
        row["text"] for row in rows if not row["rejected"]
    ]
    assert_conflicting_columns_unchanged(rows + accepted_rows)


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", None, "y"), (2, "same words", None, "x")]
    )
    predictions_df = identify_languages(docs_df, train_language_models(docs_df))
    assert rows_of(predictions_df, "lang_pred") == [("x",)] * 2


def test_empty_training_set_predicts_undetermined_and_accepts_valid_text(spark):
    empty_models = train_language_models(make_documents_df(spark, []))
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "words"), (2, None)]), empty_models
    )
    actual = rows_of(predictions_df, "doc_id", "lang_pred", "rejected")
    assert actual == [(1, "und", False), (2, "und", True)]
    assert identify_languages(make_documents_df(spark, []), empty_models).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = dict(rows_of(read_documents(spark, sample), "doc_id", "lang"))
    rows = collect_records(document_languages(spark, sample))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(labels)
    assert {r["doc_id"] for r in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )
    assert np.mean([row["rejected"] for row in held_out]) < 0.01
