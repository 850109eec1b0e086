"""Arithmetic that behaves the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero or null."""
    return try_divide(numerator, denominator)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum `column` over the rows matching `condition`; other rows contribute 0."""
    return F.sum(when(condition, as_column(column)).otherwise(0))


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))
