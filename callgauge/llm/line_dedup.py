"""Remove blocks of lines that duplicate content from an earlier document.

Matching shuffles only document *fingerprints*: the hash and size of each line. A *run* is the
shortest span starting or ending at a line that meets the minimum block size. Every block is
covered by the runs inside it, so aligning a document with the earliest document containing each
of its runs finds everything it shares with any earlier document. Each line yields at most two
such runs, and a passage in a million documents yields a million pairs, all with the earliest one.

Smaller spans are also emitted as runs when they could be a frequent line or a whole document.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from callgauge.llm.batches import make_row_udf
from callgauge.llm.patience import find_common_blocks
from callgauge.llm.rows import pack_rows, unpack_rows
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

MIN_BLOCK_CHARS = 32
BEYOND_CHANCE = 10

_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
_RUNS_SCHEMA = "doc bigint, run bigint, start int, stop int, size bigint, whole boolean"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove blocks of `text` that match an earlier document, and add removal statistics.

    Lines are compared after trimming spaces, tabs and carriage returns. A common block is removed
    if its lines total at least `min_block_chars` characters, so short lines that recur by chance
    are kept. `removed_lines` lists zero-based line numbers, and `removed_chars` is the reduction
    in length. A document with all its lines removed is kept as a row with empty text.

    A smaller non-blank block is also removed if it is the entire later document, or a line that
    occurs at least `BEYOND_CHANCE` times as often as expected by chance. Prose has about one bit
    of entropy per character, so a given line of n characters is expected once in 2^n lines, with
    a minimum expected count of one per corpus.

    Documents are ordered by ascending `doc_id`, nulls last, with ties broken by text hash.
    Rows with the same id and text count as one document and get the same result. Null text stays
    null. Duplicates within a document are kept unless they also appear in an earlier document.
    """
    if min_block_chars < 1:
        raise ValueError(f"a block needs at least one character: {min_block_chars}")
    fingerprints = _hash_document_lines(docs)
    removals = _align_pairs(
        fingerprints,
        _find_candidate_pairs(fingerprints, min_block_chars),
        min_block_chars,
    )
    rows = pack_rows(docs, "doc_id", "text", text_hash=_text_hash())
    rows = join_lookup(rows, removals, _DOC_KEY_COLUMNS, "left")

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), "cut")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    deduped_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    rows = rows.withColumn(
        "rest", when(isnull("cut"), col("text")).otherwise(deduped_text)
    )
    return unpack_rows(
        rows,
        text=col("rest"),
        removed_lines=coalesce("cut", array()),
        removed_chars=coalesce(F.length("text") - F.length("rest"), lit(0)).cast(
            "bigint"
        ),
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return each document's line `hashes` and `sizes`, with a `doc` id that follows sort order."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    split_docs = docs.dropna(subset="text").select(
        "doc_id", _text_hash(), lines.alias("lines")
    )
    fingerprints = split_docs.select(
        *_DOC_KEY_COLUMNS,
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: F.length(line)).alias("sizes"),
    )
    ordered = fingerprints.distinct().orderBy(asc_nulls_last("doc_id"), "text_hash")
    return materialize(ordered.withColumn("doc", monotonically_increasing_id()))


def _find_candidate_pairs(fingerprints: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each `doc` with the `earlier` documents in which its runs first occur.

    `runs` holds the start and stop of each shared run, and its start in the earlier document.
    `here` and `there` hold the min and max start in the later and earlier document, respectively.
    """
    line_count = F.size("sizes")
    char_count = aggregate("sizes", lit(0), lambda acc, size: acc + size)
    small_doc_length = when(char_count.between(1, min_block_chars - 1), line_count)
    total_lines, small_lengths = fingerprints.agg(
        F.sum(line_count), collect_set(small_doc_length)
    ).first()
    extract_runs = partial(
        _extract_line_runs,
        least=min_block_chars,
        small_lengths=sorted({1, *small_lengths}),
    )
    runs = fingerprints.select("doc", "hashes", "sizes").mapInArrow(
        extract_runs, _RUNS_SCHEMA
    )
    run_stats = runs.groupBy("run").agg(
        F.min("doc").alias("earlier"),
        min_by("start", "doc").alias("origin_start"),
        count("*").alias("uses"),
    )
    shared_runs = materialize(run_stats.filter(col("uses") > 1))
    matches = join_lookup(runs, shared_runs, ["run"]).filter(
        col("earlier") < col("doc")
    )
    expected_count = greatest(F.pow(0.5, "size") * (total_lines or 0), lit(1))
    is_frequent_line = (col("stop") - col("start") == 1) & (
        col("uses") >= BEYOND_CHANCE * expected_count
    )
    duplicate_runs = matches.filter(
        (col("size") >= min_block_chars) | col("whole") | is_frequent_line
    )
    pairs = duplicate_runs.groupBy("doc", "earlier").agg(
        collect_list(array("start", "stop", "origin_start")).alias("runs"),
        array(F.min("start"), F.max("start")).alias("here"),
        array(F.min("origin_start"), F.max("origin_start")).alias("there"),
    )
    return materialize(pairs)


def _extract_line_runs(
    batches: Iterator[pa.RecordBatch], least: int, small_lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's runs, flattening the lines of a batch for vectorized processing."""
    for batch in batches:
        line_counts = batch["sizes"].value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), line_counts)
        char_offsets = np.append(
            0, np.cumsum(batch["sizes"].flatten().to_numpy(), dtype=np.int64)
        )
        small_spans = (
            _find_undersized_spans(char_offsets, least, length)
            for length in small_lengths
        )
        starts, stops = np.hstack(
            [_find_shortest_spans(char_offsets, least), *small_spans]
        )
        within_doc = doc_indices[starts] == doc_indices[stops - 1]
        starts = starts[within_doc]
        stops = stops[within_doc]
        doc_offsets = (np.cumsum(line_counts) - line_counts)[doc_indices[starts]]
        runs = {
            "doc": batch["doc"].take(doc_indices[starts]),
            "run": _hash_spans(batch["hashes"].flatten().to_numpy(), starts, stops),
            "start": (starts - doc_offsets).astype(np.int32),
            "stop": (stops - doc_offsets).astype(np.int32),
            "size": char_offsets[stops] - char_offsets[starts],
            "whole": stops - starts == line_counts[doc_indices[starts]],
        }
        yield pa.record_batch(runs)


def _find_shortest_spans(char_offsets: np.ndarray, least: int) -> np.ndarray:
    """Return the starts and stops of the shortest spans that start or end at each line.

    `least` is the minimum span size in characters. `char_offsets` holds the cumulative character
    count before each line, followed by the total.
    """
    line_indices = np.arange(len(char_offsets) - 1)
    stops = np.searchsorted(char_offsets, char_offsets[:-1] + least)
    starts = np.searchsorted(char_offsets, char_offsets[1:] - least, "right") - 1
    forward_spans = np.stack([line_indices, stops])[:, stops < len(char_offsets)]
    backward_spans = np.stack([starts, line_indices + 1])[
        :, (starts >= 0) & (stops[starts] != line_indices + 1)
    ]
    return np.hstack([forward_spans, backward_spans])


def _find_undersized_spans(
    char_offsets: np.ndarray, least: int, length: int
) -> np.ndarray:
    """Return the starts and stops of non-blank spans of `length` lines under `least` characters."""
    sizes = char_offsets[length:] - char_offsets[:-length]
    starts = np.flatnonzero((sizes > 0) & (sizes < least))
    return np.stack([starts, starts + length])


def _hash_spans(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each span, using prefix sums for constant time per span."""
    powers, inverses = (
        np.cumprod(
            np.full(len(hashes), pow(_HASH_MULTIPLIER, sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers))
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]).view(
        np.int64
    )


def _align_pairs(
    fingerprints: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return the sorted line numbers to remove from each affected document, as `cut`.

    A common block cannot be longer than the shorter document, so only that many lines around the
    shared runs are compared. Each side is sliced right after it is joined to its pairs, which
    avoids shuffling a large document in full once per pair.
    """
    origins = fingerprints.select(
        col("doc").alias("earlier"), col("hashes").alias("origin")
    )
    origins = join_lookup(
        origins, pairs.select("earlier").distinct(), ["earlier"], "left_semi"
    )
    origins = materialize(origins)
    origin_lengths = origins.select("earlier", F.size("origin").alias("origin_lines"))
    later_docs = join_lookup(
        fingerprints,
        materialize(join_lookup(pairs, origin_lengths, ["earlier"])),
        ["doc"],
    )
    later_docs = later_docs.withColumn(
        "reach", F.least(F.size("hashes"), "origin_lines")
    )
    margin = col("reach")

    def slice_start(bounds_col: str) -> Column:
        return greatest(col(bounds_col)[0] - margin, lit(0))

    def slice_around(array_col: str, bounds_col: str) -> Column:
        length = col(bounds_col)[1] + margin + 1 - slice_start(bounds_col)
        return F.slice(array_col, slice_start(bounds_col) + 1, length)

    later_docs = later_docs.withColumns(
        {name: slice_around(name, "here") for name in ("hashes", "sizes")}
    )
    joined = join_lookup(later_docs, origins, ["earlier"]).withColumn(
        "origin", slice_around("origin", "there")
    )
    offset = slice_start("here")
    origin_offset = slice_start("there")
    runs = transform(
        "runs",
        lambda run: array(run[0] - offset, run[1] - offset, run[2] - origin_offset),
    )
    sliced = joined.select(
        *_DOC_KEY_COLUMNS,
        offset.alias("start"),
        "hashes",
        "sizes",
        "origin",
        runs.alias("runs"),
    )
    repeated_lines_udf = make_row_udf(
        partial(_find_repeated_lines, min_block_chars=min_block_chars), "array<int>"
    )
    repeated_lines = sliced.withColumn(
        "line", explode(repeated_lines_udf("hashes", "sizes", "origin", "runs"))
    )
    lines_to_remove = sort_array(collect_set(col("start") + col("line"))).alias("cut")
    return materialize(repeated_lines.groupBy(*_DOC_KEY_COLUMNS).agg(lines_to_remove))


def _find_repeated_lines(
    hashes: list[int],
    sizes: list[int],
    origin: list[int],
    runs: list[list],
    min_block_chars: int,
) -> list[int]:
    """Return the line indices of large enough common blocks and of shared runs the diff missed."""
    removal_mask = bytearray(len(hashes))
    for block in find_common_blocks(hashes, origin):
        if sum(sizes[block.start : block.stop]) >= min_block_chars:
            removal_mask[block.start : block.stop] = b"\1" * len(block)
    for start, stop, origin_start in runs:
        length = stop - start
        if (
            removal_mask.find(0, start, stop) >= 0
            and hashes[start:stop] == origin[origin_start : origin_start + length]
        ):
            removal_mask[start:stop] = b"\1" * length
    return [index for index, is_removed in enumerate(removal_mask) if is_removed]
