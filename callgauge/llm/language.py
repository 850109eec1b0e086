"""Language identification with character n-gram models, rejecting texts that fit none of them.

A text is assigned the language whose model gives it the lowest cross-entropy (bits per character).
It is rejected if even that exceeds the language's *threshold*. Thresholds are calibrated on a
held-out tenth of the training texts, scored by trial models trained on the rest. A text's entropy
under its own model represents a known language, and its entropy under the best other model
represents an unknown one. The standard error of a mean over n characters scales as 1 / sqrt(n), so
the threshold is relaxed accordingly for short texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    median,
    percentile,
    pmod,
    xxhash64,
)

from callgauge.llm.batches import values
from callgauge.llm.kneser_ney import (
    CharacterModel,
    compute_code_lengths,
    count_ngrams,
    estimate_models,
)
from callgauge.llm.rows import pack_rows, unpack_rows

UNDETERMINED = "und"
ORDER = 4
FALSE_REJECTION_RATE = 0.001

_CALIBRATION_FOLDS = 10
# Assumed minimum entropy ratio of unknown to known text. Label noise trains each model on some of
# the other languages, so the runner-up's entropy underestimates that of a truly unknown language.
_MIN_CONTRAST = 2
# The score is 0.5 at the threshold; its odds change by a factor of e per tenth of the threshold.
_SCORE_STEEPNESS = 10
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, entropy double, runner_up double"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and rejection thresholds (bits per character), sorted by language."""

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    limits: Sequence[float]
    order: int

    def verdict(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score`, `rejected`, `entropy`, `runner_up` entropy."""
        return arrow_udf(lambda texts: self._judge(texts), _PREDICTION_SCHEMA)(
            make_valid_utf8(text)
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        has_letters = np.array(
            [any(map(str.isalpha, text or "")) for text in values(texts)], bool
        )
        bits, symbol_counts = compute_code_lengths(self.models, self.order, texts)
        # Pad with two "no language" sentinel columns so that a best and a runner-up always exist.
        bits = np.pad(bits, [(0, 0), (0, 2)], constant_values=np.finfo(np.float32).max)
        best_index = np.where(has_letters, bits.argmin(axis=1), len(self.languages))
        has_prediction = best_index < len(self.languages)
        entropy, runner_up = np.sort(bits, axis=1)[:, :2].T / np.maximum(
            symbol_counts, 1
        )
        threshold = np.append(self.limits, np.inf)[best_index] * (
            1 + np.maximum(symbol_counts, 1) ** -0.5
        )
        relative_excess = np.where(has_prediction, entropy / threshold - 1, 0)
        posterior = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        predictions = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_index),
            "score": has_prediction
            * posterior
            * np.exp(-np.logaddexp(0, _SCORE_STEEPNESS * relative_excess)),
            "rejected": ~has_letters | (relative_excess > 0),
            "entropy": pa.array(entropy, mask=~has_prediction),
            "runner_up": pa.array(
                runner_up, mask=~has_prediction | (len(self.languages) < 2)
            ),
        }
        return pa.record_batch(predictions).to_struct_array()


def train_language_models(
    labelled_docs: DataFrame,
    order: int = ORDER,
    max_ngrams: int | None = None,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Train on the full `text` of every row that has a `lang`, without deduplicating rows.

    The models keep every n-gram by default. `max_ngrams`, if given, caps the stored models, not the
    counting, and applies separately to the trial models. A language's threshold is the midpoint of
    the median entropies of known and unknown text, raised if it would reject more than
    `false_rejection_rate` of its own texts. A language without calibration texts uses the highest
    threshold of the others; if there is none, no text containing a letter is rejected.
    """
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    texts = labelled_docs.select("lang", "text", is_holdout.alias("aside")).dropna()
    counts = count_ngrams(texts, ["lang", "aside"], order)
    training_counts = counts.withColumn("trial", explode(lit([False, True])))
    training_counts = training_counts.filter(~(col("trial") & col("aside")))
    counts = training_counts.groupBy("trial", "lang", "gram").agg(
        F.sum("count").alias("count")
    )
    models_by_key = estimate_models(
        counts, ["trial", "lang"], order, max_ngrams, apart=["trial"]
    )

    def build_models(trial: bool, thresholds: dict[str, float]) -> LanguageModels:
        languages = sorted(
            lang for is_trial, lang in models_by_key if is_trial == trial
        )
        default_threshold = max(thresholds.values(), default=np.inf)
        models = [models_by_key[trial, lang] for lang in languages]
        return LanguageModels(
            languages,
            models,
            [thresholds.get(lang, default_threshold) for lang in languages],
            order,
        )

    return build_models(
        False,
        _calibrate_thresholds(
            build_models(True, {}), texts.filter("aside"), false_rejection_rate
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1), `rejected` and `entropy`, computed from `text` alone.

    A rejected text still gets its closest language, with a score below 0.5. Ties go to the language
    that sorts first. A text that is null or has no letters is labelled `und` with score 0, and is
    rejected. If no language was trained, all other texts are also `und`, but are not rejected.
    """
    predictions = pack_rows(docs, verdict=models.verdict(col("text")))
    fields = ("lang_pred", "score", "rejected", "entropy")
    return unpack_rows(predictions, **{name: col("verdict")[name] for name in fields})


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving the others unchanged."""
    return docs.filter(~models.verdict(col("text"))["rejected"])


def _calibrate_thresholds(
    trial_models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    """Return each language's threshold. Rounding caps exact percentiles at a few thousand values."""
    prediction = inline(array(trial_models.verdict(col("text"))))
    correct_predictions = holdout.select("lang", prediction).filter(
        col("lang") == col("lang_pred")
    )
    known_entropy = F.round("entropy", 2)
    unknown_entropy = F.round(greatest("runner_up", _MIN_CONTRAST * col("entropy")), 2)
    midpoint = (median(known_entropy) + median(unknown_entropy)) / 2
    threshold = greatest(
        midpoint, percentile(known_entropy, 1 - false_rejection_rate), lit(0.01)
    )
    return dict(correct_predictions.groupBy("lang").agg(threshold).collect())
