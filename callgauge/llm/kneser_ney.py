"""Interpolated Kneser-Ney character models, counted with Spark and stored in sorted hash arrays.

Text is normalized to lower-case letters and marks; any run of other characters becomes one space.
Texts are processed in full, in passages of 65,536 characters that each start without context, to
bound memory use.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    left,
    lit,
    make_valid_utf8,
    right,
    row_number,
    substring,
    when,
)

from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

_START, _GAP = 1, ord(" ")
_PASSAGE_CHARS = 1 << 16
_CHARS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramLookup:
    """An n-gram lookup table, stored as parallel arrays of sorted hashes and their values."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning `default` for missing ones."""
        if not len(self.keys):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.keys, hashes).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A character model of discounted probabilities (`shares`) and backoff weights (`leftovers`).

    P(c | context) = shares[context + c] + leftovers[context] * P(c | shorter context).
    """

    shares: NgramLookup
    leftovers: NgramLookup

    @classmethod
    def of(
        cls, ngrams: Sequence[str], discounted_probs: np.ndarray
    ) -> "CharacterModel":
        """Build a model, using each context's remaining probability mass as its backoff weight."""
        lengths = np.fromiter(map(len, ngrams), np.int64, len(ngrams))
        keys, contexts = np.zeros((2, len(ngrams)), np.uint64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            symbols = _to_code_points("".join(ngrams[row] for row in rows)).reshape(
                -1, length
            )
            keys[rows], contexts[rows] = _hash_ngrams(symbols), _hash_ngrams(
                symbols[:, :-1]
            )
        context_keys, context_indices = np.unique(contexts, return_inverse=True)
        sort_order = np.argsort(keys)
        context_mass = np.bincount(
            context_indices[sort_order], discounted_probs[sort_order], len(context_keys)
        )
        backoff_weights = NgramLookup(
            context_keys, np.maximum(1 - context_mass, sys.float_info.epsilon)
        )
        return cls(
            NgramLookup(keys[sort_order], discounted_probs[sort_order]), backoff_weights
        )


def count_ngrams(texts: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Return the `count` of each `gram` of `order` characters in `text`, grouped by `keys`."""
    if order < 2:
        raise ValueError(f"the order must be at least 2: {order}")
    schema = texts.select(*keys).schema.add("gram", "string").add("count", "long")
    sanitized = texts.select(*keys, make_valid_utf8("text").alias("text"))
    partial_counts = sanitized.mapInArrow(
        partial(_count_ngrams_in_batches, keys=keys, order=order), schema
    )
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts: DataFrame,
    keys: Sequence[str],
    order: int,
    max_ngrams: int | None = None,
    apart: Sequence[str] = (),
) -> dict[tuple, CharacterModel]:
    """Estimate one model per `keys` group in `counts`, pruning only if `max_ngrams` is set.

    Discounts, totals and lower-order continuation counts are computed before pruning. Models with
    the same values for the `apart` keys share one `max_ngrams` budget. If it is exceeded, the
    rarest n-grams are pruned and their probability mass backs off to the shorter context, so that
    probabilities still sum to one.
    """
    counts = materialize(counts)
    suffixes = array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    distinct_suffixes = counts.select(*keys, explode(suffixes).alias("gram")).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        *keys, substring("gram", 2, order).alias("gram")
    ).count()
    context_window = Window.partitionBy(*keys, left("gram", F.length("gram") - 1))
    stat_columns = {
        "total": F.sum("count").over(context_window),
        "length": F.length("gram"),
    }
    ngrams = materialize(
        counts.unionByName(continuation_counts).withColumns(stat_columns)
    )

    length_stats = _compute_discounts(ngrams, keys)
    retained = join_lookup(ngrams, length_stats, [*keys, "length"])
    if max_ngrams is not None:
        retained = join_lookup(
            retained,
            _allocate_ngram_quotas(length_stats, keys, apart, max_ngrams),
            [*keys, "length"],
        )
        by_frequency = Window.partitionBy(*keys, "length").orderBy(
            desc("count"), "gram"
        )
        retained = retained.withColumn("rank", row_number().over(by_frequency))
        retained = retained.filter(col("rank") <= col("quota"))
    discounted_prob = (col("count") - col("discount")) / col("total")
    table = retained.select(*keys, "gram", discounted_prob.alias("share")).toArrow()
    grouped = table.group_by(keys, use_threads=False).aggregate(
        [("gram", "list"), ("share", "list")]
    )
    model_keys = zip(*(grouped[key].to_pylist() for key in keys))
    return {
        model_key: CharacterModel.of(ngram_list.as_py(), prob_list.values.to_numpy())
        for model_key, ngram_list, prob_list in zip(
            model_keys, grouped["gram_list"], grouped["share_list"]
        )
    }


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the surprisal in bits of each row's last code point given its context."""
    hashes_by_length = [
        (_distinct_hashes(ngrams[:, -length:]), _distinct_hashes(ngrams[:, -length:-1]))
        for length in range(1, ngrams.shape[1] + 1)
    ]
    for model in models:
        probability = 1 / (sys.maxunicode + 1)
        for (keys, key_indices), (contexts, context_indices) in hashes_by_length:
            backoff_weight = model.leftovers.get(contexts, 1.0)[context_indices]
            probability = (
                model.shares.get(keys, 0.0)[key_indices] + backoff_weight * probability
            )
        yield -np.log2(probability)


def compute_code_lengths(
    models: Sequence[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under each model, and its number of scored symbols."""
    bits = np.zeros((len(texts), len(models)))
    symbol_counts = np.zeros(len(texts), np.int64)
    for row_indices, passages in _iter_passage_batches(texts, range(len(texts))):
        ngrams, ngram_indices, starts = _extract_ngrams(passages, order)
        np.add.at(symbol_counts, row_indices, np.diff(starts) - (order - 1))
        for model_index, surprisals in enumerate(compute_surprisals(models, ngrams)):
            surprisals[ngrams[:, -1] == _START] = 0
            np.add.at(
                bits[:, model_index],
                row_indices,
                np.add.reduceat(surprisals[ngram_indices], starts[:-1]),
            )
    return bits, symbol_counts


def _compute_discounts(ngrams: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of `grams` and the `discount` n1 / (n1 + 2 n2) per model and length.

    n1 and n2 count the n-grams seen once and twice, each plus one so the discount is never 0 or 1.
    """
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discount = (n1 / (n1 + 2 * n2)).alias("discount")
    return materialize(
        ngrams.groupBy(*keys, "length").agg(count("*").alias("grams"), discount)
    )


def _allocate_ngram_quotas(
    length_stats: DataFrame, keys: Sequence[str], apart: Sequence[str], max_ngrams: int
) -> DataFrame:
    """Allocate an equal `quota` to each model and length, redistributing any unused budget.

    Unigrams are allocated first, because they have no shorter context to back off to.
    """
    is_unigram = col("length") == 1
    unigram_count = F.sum(when(is_unigram, col("grams"))).over(
        Window.partitionBy(*apart)
    )
    budget = when(is_unigram, max_ngrams).otherwise(max_ngrams - unigram_count)
    budget_window = Window.partitionBy(*apart, is_unigram)
    by_size = budget_window.orderBy("grams", *keys, "length")
    remaining_budget = budget - F.sum("grams").over(by_size) + col("grams")
    remaining_groups = count("*").over(budget_window) - row_number().over(by_size) + 1
    allocations = length_stats.withColumn(
        "part", floor(remaining_budget / remaining_groups)
    )
    return materialize(
        allocations.select(
            *keys, "length", F.max("part").over(budget_window).alias("quota")
        )
    )


def _count_ngrams_in_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_columns = batch.select(keys)
        rows_by_key = defaultdict(list)
        for row_index, key in enumerate(zip(*key_columns.to_pydict().values())):
            rows_by_key[key].append(row_index)
        for row_indices in rows_by_key.values():
            for _, passages in _iter_passage_batches(batch["text"], row_indices):
                ngrams, ngram_indices, _ = _extract_ngrams(passages, order)
                non_padding = ngrams[:, -1] != _START
                ngram_strings = pa.array(
                    ngrams[non_padding].view(f"<U{order}").ravel(), pa.string()
                )
                ngram_batch = key_columns.take(
                    np.full(len(ngram_strings), row_indices[0])
                ).append_column("gram", ngram_strings)
                yield ngram_batch.append_column(
                    "count", pa.array(np.bincount(ngram_indices)[non_padding])
                )


def _iter_passage_batches(
    texts: pa.Array, row_indices: Iterable[int]
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield (row indices, passages) for the given rows in batches of about a million characters."""
    passage_rows, passages, batch_chars = [], [], 0
    for row_index in row_indices:
        text = texts[row_index].as_py() or ""
        for start in range(0, len(text), _PASSAGE_CHARS):
            passage_rows.append(row_index)
            passages.append(text[start : start + _PASSAGE_CHARS])
            batch_chars += len(passages[-1])
            if batch_chars >= _CHARS_PER_BATCH:
                yield passage_rows, passages
                passage_rows, passages, batch_chars = [], [], 0
    if passages:
        yield passage_rows, passages


def _extract_ngrams(
    passages: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the n-gram index at each position, and passage start offsets.

    Passages are padded on both sides with start symbols. Ignore n-grams that end in the padding.
    """
    pad_width = order - 1
    code_points = _to_code_points(
        " " * pad_width + "".join(passage + " " * order for passage in passages)
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalization_table = np.zeros(alphabet[-1] + 1, np.uint32)
    normalization_table[alphabet] = [
        _normalize_char(chr(code_point)) for code_point in alphabet
    ]
    symbols = normalization_table[code_points]
    pad_offsets = np.cumsum([0, *(len(passage) + order for passage in passages)])
    symbols[pad_offsets[:, None] + np.arange(pad_width)] = _START
    symbols = symbols[np.append(True, (symbols[1:] != _GAP) | (symbols[:-1] > _GAP))]

    ngrams = np.lib.stride_tricks.sliding_window_view(symbols, order)
    encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    representative_positions = np.empty(len(encoded.dictionary), np.intp)
    representative_positions[ngram_indices] = np.arange(len(ngram_indices))
    return (
        ngrams[representative_positions],
        ngram_indices,
        np.flatnonzero(symbols == _START)[::pad_width],
    )


def _normalize_char(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _GAP


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


def _distinct_hashes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_hash_ngrams(ngrams), return_inverse=True)
