"""Tests for the toxicity classifier chain, including label leakage. All insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from callgauge.llm.logistic import BinaryColumns, fit_logistic
from callgauge.llm.queries import toxicity_scores
from callgauge.llm.toxicity import classify_toxicity, predict_out_of_fold, train_chain
from callgauge.sources.tables import read_raw_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, rows_of

INSULTS = [f"{consonant}{vowel}zzle" for consonant in "bdfg" for vowel in "aiou"]
CATEGORIES = ["insult", "abuse"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, insult int, abuse int")


def make_document_text(doc_id: int) -> str:
    """Generate document text, appending an insult when `doc_id` is a multiple of three."""
    return generate_text(doc_id, 30) + f" {INSULTS[doc_id % 16]}" * (doc_id % 3 == 0)


@pytest.fixture(scope="module")
def chain(spark):
    """Train a chain where abuse labels match insult labels but are too sparse to cover most terms."""
    has_insult = [int(n % 3 == 0) for n in range(1000)]
    labels = [
        (n, has_insult[n], has_insult[n] if n < 124 else None) for n in range(100, 1000)
    ]
    edge_case_labels = [
        (None, 1, 1),
        (1, 0, 0),
        (1, None, 0),
        (2, 1, 1),
        (3, 0, None),
        (5000, 1, 1),
    ]
    docs_df = make_documents_df(
        spark,
        [*((n, make_document_text(n)) for n in range(100, 1000)), *EDGE_CASE_ROWS],
    )
    return train_chain(
        with_conflicting_columns(docs_df),
        make_labels_df(spark, labels + edge_case_labels),
        CATEGORIES,
    )


def test_sparsely_labelled_category_learns_from_previous_category(spark, chain):
    holdout_df = make_documents_df(
        spark, [(n, make_document_text(n)) for n in range(2000, 2300)]
    )
    rows = collect_records(classify_toxicity(holdout_df, chain))
    assert all(
        row["insult"] == row["abuse"] == (row["doc_id"] % 3 == 0) for row in rows
    )
    assert chain.carried[1][1] > 1 and min(chain.accuracy) > 0.95


def test_out_of_fold_predictions_ignore_own_fold_labels():
    rng = random.Random(1)
    features = np.array([rng.sample(range(12), 3) for _ in range(90)])
    columns = BinaryColumns.of(features)
    folds = np.arange(90) % 3
    labels = (features < 2).any(axis=1).astype(float)
    baseline_scores = predict_out_of_fold(columns, np.ones((90, 1)), labels, folds, 0.5)
    flipped_labels = np.where(folds == 0, 1 - labels, labels)
    flipped_scores = predict_out_of_fold(
        columns, np.ones((90, 1)), flipped_labels, folds, 0.5
    )
    assert ((baseline_scores > 0.5) == labels).all()
    assert ((baseline_scores == flipped_scores) == (folds == 0)).all()


def test_fits_weight_for_every_term_in_large_vocabulary():
    vocab_size, docs_per_term = 2500, 4
    features = [
        np.array([n % vocab_size]) for n in range(vocab_size * docs_per_term)
    ] + [np.array([])] * 30_000
    labels = (np.arange(len(features)) < vocab_size * docs_per_term).astype(float)
    columns = BinaryColumns.of(features)
    model, scores = fit_logistic(columns, np.ones((len(labels), 1)), labels, 0.5)
    assert ((scores > 0.5) == labels).all()
    assert np.abs(columns.sums(labels - scores)).max() < 0.6
    assert set(range(vocab_size)) <= set(model.features)


def test_scores_edge_cases_and_flags_insult_at_end_of_long_text(spark, chain):
    edge_cases = [*EDGE_CASE_ROWS, (9, "ka " * 400_000 + INSULTS[0].upper())]
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_cases)).withColumn(
        "Insult", lit("stale")
    )
    rows = collect_records(classify_toxicity(docs_df, chain))
    assert len(rows) == len(edge_cases) and "Insult" not in rows[0]
    assert [row["doc_id"] for row in rows if row["insult"]] == [9]
    assert (
        len({row["insult_score"] for row in rows if not (row["text"] or "").strip()})
        == 1
    )
    assert_conflicting_columns_unchanged(rows)


@pytest.mark.parametrize("bound", [{"sample_rows": 2}, {"sample_features": 150}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = make_documents_df(spark, [(n, make_document_text(n)) for n in range(300)])
    labels_df = make_labels_df(spark, [(n, int(n % 3 == 0), 0) for n in range(300)])
    assert (
        np.count_nonzero(
            train_chain(docs_df, labels_df, ["insult"], **bound).weights > 1
        )
        < 3
    )


def test_chain_trained_without_labels_flags_nothing(spark):
    empty_chain = train_chain(
        make_documents_df(spark, []), make_labels_df(spark, []), CATEGORIES
    )
    scored_df = classify_toxicity(
        make_documents_df(spark, [(1, make_document_text(3))]), empty_chain
    )
    assert rows_of(scored_df, "abuse", "abuse_score") == [(False, 0.5)]
    assert classify_toxicity(make_documents_df(spark, []), empty_chain).isEmpty()


def test_toxicity_scores_cover_all_documents_and_agree_with_labels(spark, sample):
    predictions = dict(rows_of(toxicity_scores(spark, sample), "doc_id", "toxic"))
    labels = rows_of(read_raw_table(spark, sample, "labels"), "doc_id", "toxic")
    assert len(predictions) == read_raw_table(spark, sample, "documents").count()
    assert np.mean([predictions[doc_id] == toxic for doc_id, toxic in labels]) > 0.97
