"""Compare events with their neighbours in time, without a range join.

Each key's events are partitioned into time buckets that are processed independently. Rows near a
boundary are replicated into the adjacent bucket, so each bucket has all the rows it needs. Events
are aggregated per timestamp or tick before sorting, so even extreme bursts do not cause skew.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from callgauge.functions.arithmetic import integer_divide, sum_where
from callgauge.functions.clock import (
    MICROS_PER_SECOND,
    to_microseconds,
    from_microseconds,
)
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

_SECONDS_PER_BUCKET = 3600
# Tick sizes for successive refinement passes of the peak search, in microseconds.
_TICK_SIZES_MICROS = (MICROS_PER_SECOND, 1000, 1)
# Ticks with at most this much weight entering and leaving are refined directly to microseconds.
_LOW_TRAFFIC_TICK_THRESHOLD = 1000
_BOUND_COLUMNS = ("_span", "_total", "_tick", "_opening", "_low", "_high", "_last")


def _assign_time_buckets(
    df: DataFrame, event_time: Column, bucket_size: int, lookback: int, lookahead: int
) -> DataFrame:
    """Replicate rows into each time bucket (`_slice`) that needs them for `lookback` or `lookahead`.

    `_own` is false on the replicas.
    """
    bucket_ids = sequence(
        integer_divide(event_time - lookahead, bucket_size),
        integer_divide(event_time + lookback, bucket_size),
    )
    bucketed_df = df.withColumn("_slice", explode_outer(bucket_ids))
    return bucketed_df.withColumn(
        "_own", col("_slice").eqNullSafe(integer_divide(event_time, bucket_size))
    )


def find_sliding_window_peaks(
    events_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    time_col: str,
    weight_col: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Return the total weight and each sliding window's peak load and time, per key and period.

    `window_sizes` maps names to durations in whole seconds. An event's load is the total weight of
    the key's events, from any period, in the window ending at that event. `<name>` holds the highest
    load of any event in the period and `<name>_at` the earliest time at which it is reached.

    Since weights are positive, per-second totals give lower and upper bounds on the load in each
    second. Only seconds that may still contain a peak are refined to microseconds, with an
    intermediate millisecond pass for high-traffic ones. The result is exact.
    """
    event_time = to_microseconds(time_col).alias("_at")
    timed_df = events_df.select(
        *keys, col(period_col).alias("_period"), col(weight_col).alias("_n"), event_time
    )
    max_lower_bound = F.max("_low").over(Window.partitionBy(*keys, period_col, "_span"))
    is_unresolved = col("_low") < col("_high")

    candidates_df = _find_peak_candidate_seconds(
        timed_df, keys, period_col, sorted(set(window_sizes.values()))
    )
    for coarse_micros, fine_micros in pairwise(_TICK_SIZES_MICROS):
        candidates_df = materialize(candidates_df)
        max_turnover = (
            candidates_df.filter(is_unresolved)
            .agg(F.max(_turnover_upper_bound()))
            .first()[0]
        )
        if max_turnover is None:
            break
        refined_df = _refine_load_bounds(
            timed_df,
            candidates_df.filter(is_unresolved),
            keys,
            period_col,
            coarse_micros,
            fine_micros,
        )
        candidates_df = candidates_df.filter(~is_unresolved).unionByName(refined_df)
        if fine_micros == 1 or max_turnover <= _LOW_TRAFFIC_TICK_THRESHOLD:
            break
        with_best_df = candidates_df.withColumn("_best", max_lower_bound)
        candidates_df = with_best_df.filter(col("_high") >= col("_best")).drop("_best")

    def get_peak(window_size: int) -> Column:
        sort_key = struct(col("_low").alias("load"), (-col("_last")).alias("earliness"))
        return F.max(when(col("_span") == window_size, sort_key))

    return candidates_df.groupBy(*keys, period_col).agg(
        F.max("_total").alias(weight_col),
        *(get_peak(size)["load"].alias(name) for name, size in window_sizes.items()),
        *(
            from_microseconds(-get_peak(size)["earliness"]).alias(f"{name}_at")
            for name, size in window_sizes.items()
        ),
    )


def _turnover_upper_bound() -> Column:
    """Return an upper bound on the weight entering and leaving a sliding window during a tick."""
    return 2 * col("_high") - col("_opening") - col("_low")


def _find_peak_candidate_seconds(
    timed_df: DataFrame, keys: Sequence[str], period_col: str, window_sizes: list[int]
) -> DataFrame:
    """Return load bounds for each second that may contain the peak, per key, period and `_span`.

    No event's load exceeds `_high`, and the load at `_last` is at least `_low`. `_opening` is the
    load just before the second, and `_total` the weight of the whole period.
    """
    second = integer_divide("_at", MICROS_PER_SECOND).alias("_tick")
    per_second_df = timed_df.groupBy(
        *keys, col("_period").alias(period_col), second
    ).agg(F.sum("_n").alias("_n"), F.max("_at").alias("_last"))
    bucketed_df = _assign_time_buckets(
        per_second_df, col("_tick"), _SECONDS_PER_BUCKET, max(window_sizes), 0
    )
    bucket_window = Window.partitionBy("_slice", *keys).orderBy("_tick")
    period_window = Window.partitionBy(*keys, period_col)
    offsets = {
        0,
        -1,
        *(-size for size in window_sizes),
        *(-1 - size for size in window_sizes),
    }
    frames = {
        f"_until_{-n}": bucket_window.rangeBetween(Window.unboundedPreceding, n)
        for n in offsets
    }
    bucketed_df = bucketed_df.withColumns(
        {name: F.sum("_n").over(frame) for name, frame in frames.items()}
    )

    def get_running_total(offset: int) -> Column:
        return coalesce(f"_until_{-offset}", lit(0))

    def compute_bounds(window_size: int) -> Column:
        opening_load = get_running_total(-1) - get_running_total(-1 - window_size)
        lower_bound = (
            get_running_total(-1) - get_running_total(-window_size) + col("_n")
        )
        upper_bound = get_running_total(0) - get_running_total(-1 - window_size)
        return struct(
            lit(window_size).alias("_span"),
            opening_load.alias("_opening"),
            lower_bound.alias("_low"),
            upper_bound.alias("_high"),
            (upper_bound >= F.max(lower_bound).over(period_window)).alias("_contends"),
        )

    bounds_df = bucketed_df.filter("_own").withColumns(
        {
            "_spans": array(*map(compute_bounds, window_sizes)),
            "_total": F.sum("_n").over(period_window),
        }
    )
    return (
        bounds_df.select("*", inline("_spans"))
        .filter("_contends")
        .select(*keys, period_col, *_BOUND_COLUMNS)
    )


def _refine_load_bounds(
    timed_df: DataFrame,
    ticks_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    coarse_micros: int,
    fine_micros: int,
) -> DataFrame:
    """Compute load bounds for the fine ticks inside the given coarse ticks.

    The load is the opening load, plus the tick's events so far, minus those that have since left
    the sliding window: the events of the tick one window length earlier.
    """
    delay = col("_delay")
    tick_size = col("_length")
    search_keys = [*keys, period_col, "_span", "_total", "_tick", "_opening", "_length"]
    ticks_df = ticks_df.withColumn(
        "_length",
        when(
            _turnover_upper_bound() > _LOW_TRAFFIC_TICK_THRESHOLD, fine_micros
        ).otherwise(1),
    )
    delays = array(lit(0), col("_span").cast("bigint") * MICROS_PER_SECOND)
    lookup_df = ticks_df.select(*search_keys, explode(delays).alias("_delay"))
    lookup_df = lookup_df.withColumn(
        "_from", col("_tick") - integer_divide(delay, coarse_micros)
    )
    keyed_df = timed_df.withColumn("_from", integer_divide("_at", coarse_micros))
    load_changes_df = join_lookup(keyed_df, lookup_df, [*keys, "_from"])
    enters_in_period = (delay == 0) & col("_period").eqNullSafe(col(period_col))
    fine_ticks_df = load_changes_df.groupBy(
        *search_keys, integer_divide(col("_at") + delay, tick_size).alias("_fine")
    ).agg(
        sum_where(delay == 0, "_n").alias("_entered"),
        sum_where(delay > 0, "_n").alias("_left"),
        sum_where(enters_in_period, "_n").alias("_n"),
        F.max(when(enters_in_period, col("_at"))).alias("_last"),
    )
    net_change = col("_entered") - col("_left")
    closing_load = col("_opening") + F.sum(net_change).over(
        Window.partitionBy(*search_keys).orderBy("_fine")
    )
    # Events in the same microsecond are simultaneous, so bounds at that resolution are exact.
    is_inexact = (tick_size > 1).cast("int")
    bounds = {
        "_tick": col("_fine"),
        "_opening": closing_load - net_change,
        "_low": closing_load - is_inexact * (col("_entered") - col("_n")),
        "_high": closing_load + is_inexact * col("_left"),
    }
    return (
        fine_ticks_df.withColumns(bounds)
        .filter(col("_n") > 0)
        .select(*keys, period_col, *_BOUND_COLUMNS)
    )


def distance_to_nearest(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    predicates: Mapping[str, Column],
    max_distance: timedelta,
) -> DataFrame:
    """Add, per named predicate, the distance in microseconds to the key's nearest matching event.

    The distance is null if there is no such event within `max_distance`, or if the time is null.
    """
    max_micros = max_distance // timedelta(microseconds=1)
    event_time = col("_at")
    timed_df = events_df.withColumn("_at", to_microseconds(time_col))
    bucketed_df = _assign_time_buckets(
        timed_df, event_time, max(4 * max_micros, 1), max_micros, max_micros
    )
    bucket_window = Window.partitionBy("_slice", *keys)

    def compute_distance(predicate: Column) -> Column:
        previous_time = F.max(when(predicate, event_time)).over(
            bucket_window.orderBy(event_time)
        )
        next_time = F.min(when(predicate, event_time)).over(
            bucket_window.orderBy(event_time.desc())
        )
        return least(event_time - previous_time, next_time - event_time)

    distances_df = bucketed_df.withColumns(
        {name: compute_distance(predicate) for name, predicate in predicates.items()}
    )
    distances_in_range = {
        name: when(col(name) <= max_micros, col(name)) for name in predicates
    }
    return (
        distances_df.filter("_own")
        .drop("_at", "_slice", "_own")
        .withColumns(distances_in_range)
    )
