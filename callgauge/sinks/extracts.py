"""RFC 4180 CSV extracts that round-trip all values losslessly.

Nulls are written as empty fields and empty strings as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from callgauge.sinks.partitioned import partitioned_io_conf, write_partitioned

RECIPIENT = "recipient"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_extracts(df: DataFrame, path: str, recipient_col: str) -> None:
    """Overwrite the extracts under `path`, partitioned by `recipient_col`.

    The column is kept in the files so that each file is self-contained. Large partitions are
    written as multiple files by separate tasks.
    """
    output_df = df.withColumn(RECIPIENT, col(recipient_col))
    write_options = {"mode": "overwrite", "partitionOverwriteMode": "static"}
    write_partitioned(
        output_df, path, [RECIPIENT], format="csv", **write_options, **_CSV_OPTIONS
    )


def read_extracts(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all extracts under `path`, failing on any record that does not match the schema."""
    # By default Spark reads a quoted empty string as null. Setting `nullValue` to a sentinel that
    # never occurs in the files ensures that only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    with partitioned_io_conf(spark):
        return reader.csv(
            path, multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
        )
