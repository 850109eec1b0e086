"""Multi-label toxicity classification with a classifier chain.

Each category has a linear model over the words, word stems and punctuation runs of the whole
text, plus the probabilities of the preceding categories. Training uses out-of-fold probabilities,
so later classifiers learn how reliable those inputs are on unseen documents.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    make_valid_utf8,
    size,
    struct,
    xxhash64,
)

from callgauge.llm.batches import make_row_udf
from callgauge.llm.logistic import BinaryColumns, LinearModel, fit_logistic, sigmoid
from callgauge.llm.rows import hash_sample, pack_rows, unpack_rows
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

SAMPLE_ROWS = 20_000
SAMPLE_FEATURES = 12_000_000
FOLDS = 4
PENALTY = 0.5

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_STEM_CHARS = 4
_NUM_HASH_FEATURES = 1 << 22


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain, with the out-of-fold `accuracy` of each classifier.

    `weights` has one row for each of the sorted `features` in use and one column per classifier.
    `carried[i]` holds classifier i's intercept and its weights for the preceding probabilities.
    """

    categories: Sequence[str]
    features: np.ndarray
    weights: np.ndarray
    carried: Sequence[np.ndarray]
    accuracy: Sequence[float]

    @classmethod
    def of(
        cls,
        categories: Sequence[str],
        models: Sequence[LinearModel],
        accuracy: Sequence[float],
    ) -> "ClassifierChain":
        """Stack the model weights into one matrix so a text's features are looked up only once."""
        features = np.unique(
            np.concatenate(
                [[_NUM_HASH_FEATURES], *(model.features for model in models)]
            )
        )
        weights = np.zeros((len(features), len(models)))
        for i, model in enumerate(models):
            weights[np.searchsorted(features, model.features), i] = model.weights
        return cls(
            categories,
            features,
            weights,
            [model.dense_weights for model in models],
            accuracy,
        )

    def predict(self, text: str | None) -> list[float]:
        """Return the probability of each category."""
        hashes = _hash_features(text)
        indices = np.searchsorted(self.features, hashes)
        margins = self.weights[indices[self.features[indices] == hashes]].sum(axis=0)
        dense_features = [1.0]
        for margin, dense_weights in zip(margins, self.carried):
            dense_features.append(sigmoid(margin + dense_weights @ dense_features))
        return dense_features[1:]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    sample_features: int = SAMPLE_FEATURES,
    num_folds: int = FOLDS,
    penalty: float = PENALTY,
) -> ClassifierChain:
    """Fit one classifier per category, in the given order.

    `labels` has `doc_id` and one 0/1 column per category. Training uses a deterministic sample of
    at most `sample_rows` labelled documents with at most `sample_features` features in total.

    A null label excludes the row from that classifier only, and a classifier with no labels
    predicts 0.5. Duplicate ids resolve to the highest label and an arbitrary but deterministic
    text. Null ids and texts are ignored. Identical texts are assigned to the same fold.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    sample = _sample_training_data(
        docs, labels, categories, sample_rows, sample_features
    )
    sparse_features = BinaryColumns.of(
        [hashes.values.to_numpy() for hashes in sample["features"]]
    )
    flat_labels = (
        sample["labels"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    fold_ids = sample["draw"].to_numpy() % num_folds

    models = []
    accuracy = []
    dense_features = np.ones((len(sample), 1))
    for targets in flat_labels.reshape(-1, len(categories)).T:
        models.append(
            fit_logistic(sparse_features, dense_features, targets, penalty)[0]
        )
        oof_probs = predict_out_of_fold(
            sparse_features, dense_features, targets, fold_ids, penalty
        )
        accuracy.append(
            float(np.sum((oof_probs > 0.5) == targets) / max(np.sum(targets >= 0), 1))
        )
        dense_features = np.column_stack([dense_features, oof_probs])
    return ClassifierChain.of(tuple(categories), models, accuracy)


def predict_out_of_fold(
    sparse_features: BinaryColumns,
    dense_features: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    oof_probs = np.empty(len(targets))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        _, probs = fit_logistic(
            sparse_features,
            dense_features,
            np.where(held_out, np.nan, targets),
            penalty,
        )
        oof_probs[held_out] = probs[held_out]
    return oof_probs


def classify_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add `<category>_score` and a `<category>` flag (score above `threshold`) for each category.

    Each row is scored independently from its text. A null or empty text has no features, so it
    gets the chain's baseline scores.
    """
    predict_udf = make_row_udf(chain.predict, "array<double>")
    output_cols = {}
    for i, category in enumerate(chain.categories):
        output_cols[category] = col("scores")[i] > threshold
        output_cols[f"{category}_score"] = col("scores")[i]
    return unpack_rows(
        pack_rows(docs, scores=predict_udf(make_valid_utf8("text"))), **output_cols
    )


def _hash_features(text: str | None) -> np.ndarray:
    tokens = set(_TOKEN_PATTERN.findall((text or "").lower()))
    tokens |= {
        f"{token[:_STEM_CHARS]} " for token in tokens if len(token) > _STEM_CHARS
    }
    hashes = np.fromiter(map(crc32, map(str.encode, tokens)), np.uint32, len(tokens))
    hashes = np.sort(hashes % _NUM_HASH_FEATURES).astype(np.int32)
    return hashes[np.diff(hashes, prepend=-1) > 0]


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_features: int,
) -> pa.Table:
    """Collect `features`, `labels` and `draw` (the text hash) for the sample, sorted by `draw`."""
    label_array = array(
        *(F.max(col(name).cast("boolean")).cast("double") for name in categories)
    )
    doc_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(label_array.alias("labels"))
    )
    sampled_labels = materialize(hash_sample(doc_labels, "doc_id", max_rows))
    texts = join_lookup(
        docs.select("doc_id", "text").dropna(), sampled_labels, ["doc_id"]
    )
    features = make_row_udf(_hash_features, "array<int>")(make_valid_utf8("text"))
    example = struct(
        xxhash64("text").alias("draw"), features.alias("features"), "labels"
    )
    examples = texts.select("doc_id", example.alias("example")).groupBy("doc_id")
    examples = examples.agg(F.min("example").alias("example")).select(
        "doc_id", "example.*"
    )
    examples = materialize(examples)

    sizes = examples.select("doc_id", "draw", size("features").alias("size"))
    running_totals = sizes.withColumn(
        "spent", F.sum("size").over(Window.orderBy("draw", "doc_id"))
    )
    selected_ids = broadcast(
        running_totals.filter(col("spent") <= max_features).select("doc_id")
    )
    return (
        examples.join(selected_ids, "doc_id", "left_semi")
        .orderBy("draw", "doc_id")
        .toArrow()
    )
