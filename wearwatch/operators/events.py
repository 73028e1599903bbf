"""Combine errors, replacements and failures into one ``(kind, machine_id, ts, code)`` log and join it to readings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, when

from wearwatch.functions.codes import event_code
from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.times import MICROS_PER_HOUR, epoch_micros
from wearwatch.operators.joins import attach
from wearwatch.operators.readings import has_key, reading_times
from wearwatch.operators.series import Layout, apply_by_series, running_max
from wearwatch.schema import CODES, EVENT_LOGS, MACHINE_KEY, READING_KEY


def encode_events(logs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union the event logs, keeping every row with its raw ``category`` and the corresponding ``code``."""

    def encode_log(kind: str, log_df: DataFrame) -> DataFrame:
        normalized_df = log_df.selectExpr(
            f"'{kind}' AS kind", *READING_KEY, f"{EVENT_LOGS[kind][1]} AS category"
        )
        return normalized_df.withColumn("code", event_code(kind, col("category")))

    return reduce(
        DataFrame.unionByName,
        (encode_log(kind, log_df) for kind, log_df in logs_by_kind.items()),
    )


def is_usable(codes: Sequence[int] = CODES) -> Column:
    """Return a predicate for events with a machine ID, a timestamp and one of ``codes``. It is never null."""
    return has_key() & col("code").isNotNull() & col("code").isin(*codes)


def distinct_events(events: DataFrame) -> DataFrame:
    """Return the distinct ``(machine_id, ts, code)`` rows for the valid events in a single log."""
    return events.filter(is_usable()).select(*READING_KEY, "code").distinct()


def category_conditions(
    kinds: Sequence[str] = tuple(EVENT_LOGS), codes: Sequence[int] = CODES
) -> dict[str, str]:
    """Map each declared category name, such as ``e_1``, to the SQL predicate that matches its events."""
    return {
        f"{kind}_{code}": f"kind = '{kind}' AND code = {code}"
        for kind in kinds
        for code in codes
    }


def counts_by_time(
    events: DataFrame,
    kinds: Sequence[str] = tuple(EVENT_LOGS),
    codes: Sequence[int] = CODES,
) -> DataFrame:
    """Count valid events by machine and timestamp, with one column per declared category."""
    count_exprs = {
        name: f"int(count_if({condition}))"
        for name, condition in category_conditions(kinds, codes).items()
    }
    return summarise(events.filter(is_usable(codes)), READING_KEY, count_exprs)


def counts_at_readings(telemetry: DataFrame, events: DataFrame) -> DataFrame:
    """Count the events in each category at each reading's exact timestamp."""
    times_df = reading_times(telemetry).distinct()
    return times_df.join(counts_by_time(events), list(READING_KEY), "left").fillna(
        0, list(category_conditions())
    )


def time_since_events(
    telemetry: DataFrame, events: DataFrame, unit_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Return the whole time units since each category's latest event at or before each reading, or null if none.

    This as-of join avoids generating row pairs by sorting events and readings together and forward-filling the
    event timestamps.
    """
    last_event_scans = {
        f"d{name}": running_max(f"IF({condition}, _at, NULL)")
        for name, condition in category_conditions().items()
    }

    def forward_fill_event_times(layout: Layout, timeline_df: DataFrame) -> DataFrame:
        deduped_df = layout.distinct(timeline_df, MACHINE_KEY)
        timestamped_df = with_expressions(
            deduped_df, {"_at": epoch_micros("ts"), "_is_reading": "kind IS NULL"}
        )
        return layout.scan(
            timestamped_df, MACHINE_KEY, ["_at", "_is_reading"], last_event_scans
        )

    valid_df = events.filter(is_usable()).select(*READING_KEY, "kind", "code")
    scanned_df = apply_by_series(
        forward_fill_event_times,
        valid_df.unionByName(reading_times(telemetry), allowMissingColumns=True),
    )
    elapsed_exprs = {
        name: f"(_at - {name}) div {unit_micros}" for name in last_event_scans
    }
    return project(scanned_df.filter("_is_reading"), READING_KEY, elapsed_exprs)


def reconcile_replacements(events: DataFrame) -> DataFrame:
    """Match replacements to failures on machine, timestamp and code. Duplicate keys are counted and never fan out."""
    n_replacements = col("maintenance_rows")
    n_failures = col("failure_rows")
    counts_df = (
        events.filter(col("kind").isin("m", "f"))
        .dropna(subset=[*READING_KEY, "code"])
        .groupBy(*READING_KEY, "code")
        .agg(
            count_if(col("kind") == "m").alias("maintenance_rows"),
            count_if(col("kind") == "f").alias("failure_rows"),
        )
    )
    side = (
        when(n_failures == 0, "left_only")
        .when(n_replacements == 0, "right_only")
        .otherwise("both")
    )
    one_to_one = greatest(n_replacements, n_failures) == 1
    return counts_df.select(
        *READING_KEY,
        "code",
        side.alias("side"),
        n_replacements,
        n_failures,
        one_to_one.alias("one_to_one"),
    )


def find_unmatched_events(events: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the events that contribute to no feature, each with the first applicable ``reason``."""
    times_df = reading_times(telemetry)
    valid_df = events.filter(is_usable())
    service_ranges_df = summarise(
        times_df, MACHINE_KEY, {"first_ts": "min(ts)", "last_ts": "max(ts)"}
    )
    matched_keys_df = times_df.distinct().join(
        valid_df.select(*READING_KEY).distinct(), list(READING_KEY), "left_semi"
    )
    unmatched_df = attach(
        attach(valid_df, matched_keys_df, READING_KEY, "left_anti"),
        service_ranges_df,
        MACHINE_KEY,
        "left",
    )
    unmatched_reason = (
        when(col("first_ts").isNull(), "no_readings")
        .when(col("ts").between(col("first_ts"), col("last_ts")), "between_readings")
        .otherwise("outside_service")
    )
    invalid_reason = when(has_key(), "bad_code").otherwise("no_key")
    columns = ["kind", *READING_KEY, "code"]
    invalid_df = events.filter(~is_usable()).select(
        *columns, invalid_reason.alias("reason")
    )
    return invalid_df.unionByName(
        unmatched_df.select(*columns, unmatched_reason.alias("reason"))
    )
