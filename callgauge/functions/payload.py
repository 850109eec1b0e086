"""Strict parsing of the JSON payloads in the report feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

STRING_FIELDS = (
    "role",
    "status",
    "serverorgid",
    "clientorgid",
    "endpoint",
    "httpmethod",
    "statuscode",
)

# Reject non-standard JSON syntax and lift the parser's limits on nesting depth and value length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})Z\z"


def with_payload_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Add a `members` struct with the given top-level fields of `payload` as strings.

    The struct is null unless the payload is exactly one JSON object. Spark's parser ignores
    trailing content after the first value, so the payload is wrapped in an array and followed
    by a sentinel containing its hash. The sentinel is parsed as the second element only if
    the payload has no trailing content.
    """
    sentinel = xxhash64("payload").cast("string")
    wrapped = concat(lit("["), "payload", lit(',{"_seal":"'), sentinel, lit('"}]'))
    fields = ",".join(f"{name}:string" for name in field_names)
    parsed = from_json(
        wrapped, f"array<struct<{fields},_seal:string>>", _STRICT_JSON_OPTIONS
    )
    # Using explode stops the optimizer from duplicating from_json in downstream filters.
    parsed_df = df.withColumn("_parsed", explode(array(parsed)))
    is_valid = get("_parsed", 1)["_seal"] == sentinel
    return parsed_df.withColumn("members", when(is_valid, get("_parsed", 0))).drop(
        "_parsed"
    )


def parse_typed_fields() -> Column:
    """Parse `processtimespan` (bigint), `ts` and `arrived_at` (strings) into a struct.

    The corrupt record field `_refused` is non-null if a value is present but cannot be parsed.
    This distinguishes a type mismatch, such as a fraction or an object, from a missing value.
    """
    schema = "processtimespan bigint, ts string, arrived_at string, _refused string"
    return from_json(
        "payload",
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_refused"},
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp like 2025-07-02T13:05:09.120Z; null for other formats or invalid times."""
    return regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def is_valid_timestamp_or_null(text: Column) -> Column:
    """Check whether the field is missing, null, or parseable by `parse_utc_timestamp`."""
    return text.isNull() | parse_utc_timestamp(text).isNotNull()
