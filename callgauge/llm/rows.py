"""Helpers for reading corpus tables and passing input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, struct, substring, unhex, xxhash64

from callgauge.sources.tables import read_raw_table

_PACKED_ROW_COLUMN = "carried"


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read all columns of the `documents` table at `location`."""
    return read_raw_table(spark, location, "documents")


def pack_rows(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Select working columns and pack each input row into a struct to avoid name collisions."""
    working_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias(_PACKED_ROW_COLUMN), *names, *working_cols)


def unpack_rows(packed: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the rows packed by `pack_rows`, adding or replacing the given columns."""
    added_names = {name.lower() for name in (*names, *columns)}
    fields = packed.schema[_PACKED_ROW_COLUMN].dataType.names
    passthrough_cols = (
        col(_PACKED_ROW_COLUMN)[name].alias(name)
        for name in fields
        if name.lower() not in added_names
    )
    return packed.select(
        *passthrough_cols,
        *names,
        *(column.alias(name) for name, column in columns.items())
    )


def text_join_key(text: Column | str = "text") -> Column:
    """Hash the text to a 16-byte join key, since ids may be null or duplicated."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def hash_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Deterministically sample the `size` rows with the lowest hash of `key`.

    The input is prefiltered to about twice the sample size to keep the final sort small.
    """
    normalized_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, xxhash64(*df.columns))
        .limit(size)
    )
