"""Match URL paths against templates such as /cards/{cardId}/charges, using only equi-joins.

Templates are grouped by their shape: the number of segments and which of them are placeholders.
A path is masked once for each shape of its length and the result is used as the join key, so the
cost scales with the small number of shapes, not with the number of templates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from callgauge.operators.joins import join_lookup

# Sentinel for a placeholder. No segment can equal it, since paths are split on slashes.
_WILDCARD_MARKER = "/"


def _split_path(path_col: Column | str) -> Column:
    return split(translate(path_col, ascii_uppercase, ascii_lowercase), "/")


def _is_placeholder(segment: Column) -> Column:
    return segment.startswith("{") & segment.endswith("}")


def _mask_placeholder_segments() -> Column:
    def mask_segment(segment: Column, is_placeholder: Column) -> Column:
        return when(is_placeholder & (segment != ""), _WILDCARD_MARKER).otherwise(
            segment
        )

    return zip_with("_segments", "_shape", mask_segment)


def match_templates(
    paths_df: DataFrame, path_col: str, templates_df: DataFrame
) -> DataFrame:
    """Left-join distinct rows of `paths_df` to their best-matching `template` in `templates_df`.

    Query strings, surrounding spaces, trailing slashes and ASCII case are ignored. The best match
    is the template with the fewest placeholders; ties go to the first in code point order.
    """
    parsed_templates_df = (
        templates_df.withColumn("_segments", _split_path("template"))
        .withColumn("_shape", transform("_segments", _is_placeholder))
        .withColumn("_length", size("_segments"))
    )
    patterns_df = parsed_templates_df.select(
        to_json(_mask_placeholder_segments()).alias("_pattern"),
        size(F.filter("_segments", _is_placeholder)).alias("_placeholders"),
        *templates_df.columns,
    )

    normalized_path = rtrim(trim(substring_index(path_col, "?", 1)), lit("/"))
    parsed_paths_df = paths_df.withColumn(
        "_segments", _split_path(normalized_path)
    ).withColumn("_length", size("_segments"))
    path_shapes_df = join_lookup(
        parsed_paths_df,
        parsed_templates_df.select("_length", "_shape").distinct(),
        ["_length"],
        "left",
    )
    matches_df = join_lookup(
        path_shapes_df.withColumn("_pattern", to_json(_mask_placeholder_segments())),
        patterns_df,
        ["_pattern"],
        "left",
    )
    candidate = struct(
        "_placeholders", "template", struct(*templates_df.columns).alias("row")
    )
    best_match = F.min(when(col("template").isNotNull(), candidate))["row"].alias(
        "_best"
    )
    return (
        matches_df.groupBy(*paths_df.columns)
        .agg(best_match)
        .select(*paths_df.columns, "_best.*")
    )
