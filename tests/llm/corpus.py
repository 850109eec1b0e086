"""Small synthetic corpora and shared assertions for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)

SYLLABLES = {
    "aa": "ka lo mi ne ru ta vo si ha pe".split(),
    "bb": "sch ung ber ach ein pf tz ö ge keit".split(),
    "cc": "да не ко ли ра ту ши зо бе мы".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language, with two to five syllables per word."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


# Covers nulls in every column, blank and very long texts, and duplicate rows, IDs and texts.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "web", "aa"),
    (1, generate_text(1, 60), "web", "aa"),
    (1, generate_text(2, 60), "web", "aa"),
    (2, None, "web", "aa"),
    (3, "", None, "aa"),
    (4, " \t\r\n", "books", None),
    (None, generate_text(3, 40, "bb"), "books", "bb"),
    (None, generate_text(1, 60), None, None),
    (None, None, None, None),
    (5, generate_text(4, 80_000), "books", "aa"),
    (-6, "Émile ÉMILE 😀 x\x00", "", "bb"),
    (7, generate_text(2, 60).upper(), "Web", "aa"),
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """
    carried count cut draw fingerprint keepers offset order pieces place range rest result scores
    size text_hash text_key threshold tie verdict dotted.name
""".split()


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (doc_id, text, source, lang) rows, padding short rows with nulls."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column, with its own name as the value, plus a map column."""
    literal_cols = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return df.select("*", *literal_cols, create_map(lit("k"), lit(1)).alias("tags"))


def assert_conflicting_columns_unchanged(rows: Sequence[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
