"""Telemetry coverage profiles by machine and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from wearwatch.functions.columns import summarise, with_expressions
from wearwatch.functions.times import epoch_hour
from wearwatch.operators.readings import reading_times
from wearwatch.operators.series import Layout, apply_by_series
from wearwatch.schema import MACHINE_KEY, READING_KEY

# Sketches of 2^14 hashes are exact up to that many keys and have a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def machine_extents(telemetry: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the reading count, time range and longest gap for each reporting or registered machine."""

    def compute_extents(layout: Layout, times_df: DataFrame) -> DataFrame:
        # Gaps within a clock hour truncate to 0 hours, so the window needs only one row per hour, regardless of
        # the reporting frequency.
        deduped_df = with_expressions(
            layout.distinct(times_df, MACHINE_KEY), {"hour_no": epoch_hour("ts")}
        )
        hourly_df = summarise(
            deduped_df,
            [*MACHINE_KEY, "hour_no"],
            {"n": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"},
        )
        gap = col("first_ts") - lag("last_ts").over(
            Window.partitionBy(*MACHINE_KEY).orderBy("hour_no")
        )
        agg_exprs = {
            "n_readings": "sum(n)",
            "first_ts": "min(first_ts)",
            "last_ts": "max(last_ts)",
            "longest_gap_hours": "IF(sum(n) > 1, coalesce(max(gap) div INTERVAL 1 HOUR, 0), NULL)",
        }
        return summarise(hourly_df.withColumn("gap", gap), MACHINE_KEY, agg_exprs)

    registered_df = machines.select(*MACHINE_KEY, lit(True).alias("registered"))
    all_machines_df = registered_df.join(
        apply_by_series(compute_extents, reading_times(telemetry)), "machine_id", "full"
    )
    return all_machines_df.fillna({"registered": False, "n_readings": 0})


def machines_per_time(telemetry: DataFrame) -> DataFrame:
    """Count the distinct machines that reported at each timestamp."""
    return (
        telemetry.filter("ts IS NOT NULL")
        .groupBy("ts")
        .agg(count_distinct("machine_id").alias("n_machines"))
    )


def estimate_daily_keys(telemetry: DataFrame) -> DataFrame:
    """Return daily row counts and approximate distinct counts of machines and readings. Only sketches are shuffled."""
    approx_counts = (
        theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*key_cols), _SKETCH_BITS)
        ).alias(name)
        for name, key_cols in {
            "n_machines": MACHINE_KEY,
            "n_readings": READING_KEY,
        }.items()
    )
    grouped_by_day = reading_times(telemetry).groupBy(
        col("ts").cast("date").alias("reading_date")
    )
    return grouped_by_day.agg(count("*").alias("n_rows"), *approx_counts)
