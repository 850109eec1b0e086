"""Helpers for applying Python functions to the Arrow batches of a column."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def values(array: pa.Array) -> Iterator:
    """Lazily convert an array to Python values, to avoid holding a text batch in memory twice."""
    return (value.as_py() for value in array)


def make_row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `function` with the values of each row, including nulls."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *map(values, arrays))), arrow_type)

    return arrow_udf(apply_to_rows, spark_type)
