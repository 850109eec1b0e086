"""Grouping of outages, overloads and slowdowns into incidents, each with its likely origin.

1. Every five-minute slot of a server and source is checked for the three symptoms.
2. A server's degraded slots, across sources and symptoms, are sessionized into episodes.
3. An episode may link to one earlier episode as its cause: that of an upstream server that was
   failing this institution's calls at its onset (a cascade), or otherwise the first in a wave of
   unusually many episodes that started together (a shared cause, such as a common provider).
4. Episodes whose links lead to the same root episode form one incident.

Time overlap alone does not link episodes, since among many institutions one is always degraded.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    log,
    min_by,
    percentile,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from callgauge.functions import rules
from callgauge.functions.arithmetic import null_as_false, integer_divide, ratio
from callgauge.functions.clock import (
    MINUTES_PER_DAY,
    Day,
    DayWindow,
    local_day,
    to_minute_index,
    from_minute_index,
)
from callgauge.operators.hierarchy import find_roots
from callgauge.operators.joins import join_lookup
from callgauge.sources.schemas import ALL_SOURCES, DAY_COLUMN
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize

SLOT_MINUTES = 5
# A slot below the availability threshold counts as degraded if at least this many calls failed.
MIN_BAD_CALLS = 3
# A slowdown needs this many calls, with typical latency this many times the endpoint baseline.
MIN_SLOW_CALLS = 5
SLOWDOWN_FACTOR = 3.0
# An endpoint's baseline is the median of its daily mean log latency over this many prior days.
BASELINE_DAYS = 90
# Maximum number of consecutive symptom-free slots within an episode.
MAX_GAP_SLOTS = 3
# A wave needs at least MIN_WAVE_EPISODES episodes starting within WAVE_SLOTS slots.
WAVE_SLOTS = 3
MIN_WAVE_EPISODES = 3

_COUNT_COLUMNS = ("calls", "failed_calls", "overloaded_calls")


def group_incidents(
    reports: DataFrame,
    up_percent: int = rules.UP_THRESHOLD_PERCENT,
    min_bad_calls: int = MIN_BAD_CALLS,
    slowdown_factor: float = SLOWDOWN_FACTOR,
) -> DataFrame:
    """Return one row per incident with its time range, origin, institutions and call counts.

    `pattern` is `local` for a single episode, `cascade` if the others resulted from calls to
    failing servers, and `shared` if some are linked only by starting together. For `shared`
    incidents, the origin is simply the first server affected.
    """
    slot_counts = materialize(_aggregate_slot_counts(reports))
    symptoms = _find_symptoms(slot_counts, up_percent, min_bad_calls, slowdown_factor)
    degraded_slots = materialize(_label_episodes(symptoms))
    episodes = materialize(_summarize_episodes(degraded_slots))
    upstream = _find_upstream_causes(
        slot_counts, degraded_slots, episodes, min_bad_calls
    )
    linked = materialize(
        episodes.join(upstream, "episode", "left").join(
            _find_wave_leaders(episodes), "episode", "left"
        )
    )
    causes = linked.select("episode", coalesce("upstream", "leader").alias("cause"))
    return _summarize_incidents(
        linked.join(find_roots(causes, "episode", "cause"), "episode")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _collect_sorted_union(array_col: str) -> Column:
    """Aggregate arrays into their sorted union. Assumes low-cardinality elements."""
    return sort_array(array_distinct(flatten(collect_set(array_col)))).alias(array_col)


def _slot_start_time(slot: Column) -> Column:
    return from_minute_index(slot * SLOT_MINUTES)


def _aggregate_slot_counts(reports: DataFrame) -> DataFrame:
    """Count calls per source, server, endpoint and slot; split failures by client (`victim`)."""
    eligible_reports = reports.filter(
        rules.passes_all_rules(rules.availability_rules())
    )
    latency = col("processtimespan")
    log_latency = when(~rules.is_overload() & (latency < float("inf")), log(latency))
    return (
        eligible_reports.dropna(subset=["serverorgid", "ts"])
        .groupBy(
            "source",
            "serverorgid",
            "endpoint",
            integer_divide(to_minute_index("ts"), SLOT_MINUTES).alias("slot"),
            when(rules.is_failure(), col("clientorgid")).alias("victim"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(rules.is_failure() & ~rules.is_overload()).alias("failed_calls"),
            count_if(rules.is_overload()).alias("overloaded_calls"),
            count(log_latency).alias("timed"),
            F.sum(log_latency).alias("log_sum"),
            F.max(log_latency).alias("log_max"),
            F.min("ts").alias("first_call"),
            F.min(when(rules.is_failure(), col("ts"))).alias("first_failure"),
        )
    )


def _with_baseline_latency(slot_counts: DataFrame) -> DataFrame:
    """Add `usual`, the endpoint's baseline log latency.

    The baseline uses prior days so that a long slowdown is not masked by its own latencies.
    An endpoint with no history falls back to the current day.
    """
    keys = ["source", "serverorgid", "endpoint"]
    with_day = slot_counts.withColumn(
        "day", integer_divide("slot", MINUTES_PER_DAY // SLOT_MINUTES)
    )
    daily = with_day.groupBy(*keys, "day").agg(
        ratio(F.sum("log_sum"), F.sum("timed")).alias("own")
    )
    lookback_window = (
        Window.partitionBy(*keys).orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline = coalesce(percentile("own", 0.5).over(lookback_window), "own").alias(
        "usual"
    )
    return join_lookup(
        with_day, materialize(daily.select(*keys, "day", baseline)), [*keys, "day"]
    )


def _find_symptoms(
    slot_counts: DataFrame, up_percent: int, min_bad_calls: int, slowdown_factor: float
) -> DataFrame:
    """Return the slots with `symptoms` per server and source, with onset time as `first_sign`."""
    # Exclude the slowest call so that a single latency outlier cannot trigger a slowdown.
    total_excess = F.sum(col("log_sum") - col("timed") * col("usual"))
    max_excess = F.max(col("log_max") - col("usual"))
    slots = (
        _with_baseline_latency(slot_counts)
        .groupBy("serverorgid", "source", "slot")
        .agg(
            *_sum_columns(*_COUNT_COLUMNS, "timed"),
            exp(ratio(total_excess - max_excess, F.sum("timed") - 1)).alias("slowness"),
            F.min("first_call").alias("first_call"),
            F.min("first_failure").alias("first_failure"),
        )
    )

    def breaches_threshold(bad_calls: Column) -> Column:
        return (bad_calls >= min_bad_calls) & (
            bad_calls * 100 > col("calls") * (100 - up_percent)
        )

    # If only the two failure types combined breach the threshold, report the more frequent one.
    failed = col("failed_calls")
    overloaded = col("overloaded_calls")
    is_down = breaches_threshold(failed + overloaded)
    checks = {
        "outage": breaches_threshold(failed) | (is_down & (failed >= overloaded)),
        "overload": breaches_threshold(overloaded) | (is_down & (overloaded > failed)),
        "slowdown": (col("timed") >= MIN_SLOW_CALLS)
        & (col("slowness") >= slowdown_factor),
    }
    symptoms = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    onset_time = when(checks["outage"] | checks["overload"], col("first_failure"))
    return slots.select(
        "serverorgid",
        "source",
        "slot",
        *_COUNT_COLUMNS,
        symptoms.alias("symptoms"),
        onset_time.otherwise(col("first_call")).alias("first_sign"),
    ).filter(size("symptoms") > 0)


def _label_episodes(degraded_slots: DataFrame) -> DataFrame:
    """Add `episode`, a struct of start time and server that acts as both id and sort key."""
    server_window = Window.partitionBy("serverorgid").orderBy("slot", "source")
    same_episode = null_as_false(
        col("slot") - lag("slot").over(server_window) <= MAX_GAP_SLOTS + 1
    )
    numbered = degraded_slots.withColumn("opens", ~same_episode).withColumn(
        "number", count_if("opens").over(server_window)
    )
    start = F.min("first_sign").over(Window.partitionBy("serverorgid", "number"))
    return numbered.withColumn(
        "episode", struct(start.alias("started_at"), "serverorgid")
    )


def _summarize_episodes(degraded_slots: DataFrame) -> DataFrame:
    onset = struct("first_sign", "source", col("symptoms")[0].alias("symptom"))
    return degraded_slots.groupBy("episode").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.min(onset).alias("opening"),
        collect_set("source").alias("sources"),
        _collect_sorted_union("symptoms"),
        *_sum_columns(*_COUNT_COLUMNS),
    )


def _find_upstream_causes(
    slot_counts: DataFrame,
    degraded_slots: DataFrame,
    episodes: DataFrame,
    min_bad_calls: int,
) -> DataFrame:
    """Find `upstream`, the earlier episode that failed the most of the institution's calls at onset."""
    slot_keys = ["serverorgid", "source", "slot"]
    client_failures = (
        slot_counts.filter(col("victim") != col("serverorgid"))
        .join(
            degraded_slots.select(*slot_keys, col("episode").alias("upstream")),
            slot_keys,
        )
        .select("victim", "slot", "upstream", "calls")
    )
    onsets = episodes.select(
        "episode",
        col("episode.serverorgid").alias("victim"),
        explode(sequence(col("first_slot") - 1, "first_slot")).alias("slot"),
    )
    candidates = (
        onsets.join(client_failures, ["victim", "slot"])
        .filter(col("upstream") < col("episode"))
        .groupBy("episode", "upstream")
        .agg(*_sum_columns("calls"))
        .filter(col("calls") >= min_bad_calls)
    )
    top_candidate = F.min(struct(-col("calls"), "upstream"))["upstream"]
    return candidates.groupBy("episode").agg(top_candidate.alias("upstream"))


def _find_wave_leaders(episodes: DataFrame) -> DataFrame:
    """Map the later episodes of a wave to its earliest episode, the `leader`.

    A wave is a sliding window in which significantly more episodes start than expected by chance.
    """
    span = F.max("first_slot") - F.min("first_slot") + 1
    slots_per_day = MINUTES_PER_DAY // SLOT_MINUTES
    expected = episodes.agg(
        count("*") * WAVE_SLOTS / greatest(span, lit(slots_per_day))
    ).first()[0]
    threshold = max(MIN_WAVE_EPISODES, expected + 6 * math.sqrt(expected))

    window_starts = sequence(col("first_slot") - (WAVE_SLOTS - 1), "first_slot")
    onsets = episodes.select("episode", explode(window_starts).alias("stretch"))
    waves = (
        onsets.groupBy("stretch")
        .agg(count("*").alias("onsets"), F.min("episode").alias("leader"))
        .filter(col("onsets") >= threshold)
    )
    followers = onsets.join(waves, "stretch").filter(col("leader") < col("episode"))
    return followers.groupBy("episode").agg(F.min("leader").alias("leader"))


def _summarize_incidents(episodes: DataFrame) -> DataFrame:
    is_wave_only = col("leader").isNotNull() & col("upstream").isNull()
    pattern = when(bool_or(is_wave_only), "shared").when(count("*") > 1, "cascade")
    onset = min_by("opening", "episode")
    incidents = episodes.groupBy(
        col("root.serverorgid").alias("origin_orgid"),
        col("root.started_at").alias("started_at"),
    )
    return incidents.agg(
        _slot_start_time(F.max("last_slot") + 1).alias("ended_at"),
        onset["source"].alias("origin_source"),
        onset["symptom"].alias("origin_symptom"),
        pattern.otherwise("local").alias("pattern"),
        count("*").alias("episodes"),
        sort_array(collect_set("episode.serverorgid")).alias("orgids"),
        _collect_sorted_union("sources"),
        _collect_sorted_union("symptoms"),
        *_sum_columns(*_COUNT_COLUMNS),
    )


def incident_grouping(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
    up_percent: int = rules.UP_THRESHOLD_PERCENT,
    min_bad_calls: int = MIN_BAD_CALLS,
    slowdown_factor: float = SLOWDOWN_FACTOR,
) -> DataFrame:
    """Group outages, overloads and slowdowns into incidents, each with its likely origin.

    The date range selects incidents by start day; prior days are also read for latency baselines.
    """
    window = DayWindow.of(first_day, last_day)
    read_window = window.widened(BASELINE_DAYS)
    reports = read_reports(
        spark,
        location,
        ALL_SOURCES,
        read_window.first,
        read_window.last,
        local_days=True,
    )
    incidents = group_incidents(reports, up_percent, min_bad_calls, slowdown_factor)
    return window.restrict(
        incidents.withColumn(DAY_COLUMN, local_day("started_at")), DAY_COLUMN
    ).drop(DAY_COLUMN)
