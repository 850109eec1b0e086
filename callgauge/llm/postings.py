"""A positional inverted index over texts, with phrase and proximity search.

The index is a Parquet table of postings: `term`, `text_key` and `position`. It is partitioned by
document, so building it requires no shuffle and frequent terms are spread across all files. A
search shuffles only the postings of rare terms and of the candidate texts that contain them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
    when,
)

from callgauge.llm.rows import text_join_key
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. The separators are listed
# individually so that the JVM uses a bit set, which is several times faster than testing ranges.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATOR_CHARS}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Posting lists are joined in blocks of this many positions to bound the work per probe.
_BLOCK_SIZE = 64


def tokenize(text: Column | str = "text") -> Column:
    """Split the text into words without normalizing them."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def as_term(word: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster, but is only safe for all-ASCII words."""
    translated = translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def write_postings(
    docs: DataFrame, path: str, phrases: DataFrame | None = None
) -> DataFrame:
    """Index the texts of `docs` in a new directory and return the stored postings.

    By default all terms are stored, so the index supports any later search. If `phrases` is given,
    only the terms needed to search for those phrases are stored. Null texts have no postings.
    """
    keyed_docs = docs.select(text_join_key().alias("text_key"), "text")
    # Referencing the key here makes codegen hash each text once instead of once per word.
    words = when(col("text_key").isNotNull(), tokenize())
    postings = keyed_docs.select(
        "text_key", posexplode(words).alias("position", "word")
    )
    postings = postings.select(
        as_term(col("word")).alias("term"), "text_key", "position"
    )
    if phrases is not None:
        postings = _filter_postings(
            postings, phrases.select(explode("terms").alias("term")), "term"
        )
    postings.write.parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of `phrases`, each with a unique `phrase_id` and an array of `terms`.

    Candidate starts are the positions of a phrase's rarest term minus that term's offset. They are
    intersected with the posting list of the second rarest term, then with the posting lists of
    all terms. A term may be up to `slop` positions from its expected position.

    The result has `text_key`, `phrase_id`, the `first` and `last` positions of the match, and
    `exact`, which is true if every term is at its expected position.
    """
    if slop < 0:
        raise ValueError(f"the slop cannot be negative: {slop}")
    terms = _rank_terms(postings, phrases)
    rarest = terms.filter(col("rarity") == 1)
    second_rarest = terms.filter(col("rarity") == least("length", lit(2)))

    start = (col("position") - col("offset")).alias("start")
    candidates = join_lookup(postings, rarest, ["term"]).select(
        "text_key", "phrase_id", start
    )
    pruned = _intersect_postings(
        candidates.distinct(),
        second_rarest,
        _filter_postings(postings, second_rarest, "term"),
        slop,
    )
    candidates = materialize(pruned.select(*candidates.columns).distinct())

    term_hits = _intersect_postings(
        candidates, terms, _filter_postings(postings, candidates, "text_key"), slop
    )
    matches = term_hits.groupBy(*candidates.columns, "length").agg(
        size(collect_set("offset")).alias("near"),
        count_if(col("position") == col("place")).alias("in_place"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    is_exact = col("in_place") == col("length")
    end = col("start") + col("length")
    return matches.filter(col("near") == col("length")).select(
        "text_key",
        "phrase_id",
        when(is_exact, col("start")).otherwise(col("first")).alias("first"),
        when(is_exact, end - 1).otherwise(col("last")).alias("last"),
        is_exact.alias("exact"),
    )


def _filter_postings(
    postings: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Filter by inner join, as a semi-join would be pushed down and compute each term three times."""
    return join_lookup(
        postings, materialize(lookup.select(join_key).distinct()), [join_key]
    )


def _rank_terms(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their `offset` and `rarity` rank (1 is least frequent)."""
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    frequencies = materialize(
        _filter_postings(postings, terms, "term").groupBy("term").count()
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    term_counts = join_lookup(terms, frequencies, ["term"], "left")
    return materialize(
        term_counts.withColumn("rarity", row_number().over(rarity_window)).drop("count")
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """For each candidate start, find term occurrences within `slop` of their expected position."""
    expected_pos = col("start") + col("offset")
    blocks = sequence(
        floor((expected_pos - slop) / _BLOCK_SIZE),
        floor((expected_pos + slop) / _BLOCK_SIZE),
    )
    probes = join_lookup(candidates, terms, ["phrase_id"]).withColumn(
        "block", explode(blocks)
    )
    posting_lists = postings.groupBy(
        "text_key", "term", floor(col("position") / _BLOCK_SIZE).alias("block")
    )
    posting_lists = posting_lists.agg(collect_set("position").alias("positions"))
    joined = probes.join(posting_lists, ["text_key", "term", "block"]).withColumn(
        "place", expected_pos
    )
    joined = joined.withColumn("position", explode("positions"))
    return joined.filter(F.abs(col("position") - col("place")) <= slop)
