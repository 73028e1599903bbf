"""Convert raw telemetry to readings: one row per machine and timestamp, deduplicated to the latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from wearwatch.functions.columns import project, with_expressions
from wearwatch.functions.times import epoch_micros
from wearwatch.functions.values import finite
from wearwatch.operators.joins import attach
from wearwatch.operators.series import (
    ROW_NO,
    Layout,
    WholeSeries,
    apply_by_series,
    choose_layout,
    running_sum,
)
from wearwatch.schema import MACHINE_KEY, READING_KEY, SENSORS
from wearwatch.sources.scratch import materialize


def has_key() -> Column:
    """Return a predicate that is true when both ``machine_id`` and ``ts`` are non-null."""
    return expr("machine_id IS NOT NULL AND ts IS NOT NULL")


def reading_versions(
    telemetry: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Drop rows with a null key and replace non-finite values with null. Duplicates and corrections are retained."""
    return telemetry.filter(has_key()).select(
        *READING_KEY, "seq", *map(finite, sensors)
    )


def deduplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Return the row with the highest ``seq`` for each reading, including any null values in that row.

    Each machine's readings end up in a single task, except for skewed machines, which are spread across many.
    """

    def deduplicate(layout: Layout, versions: DataFrame) -> DataFrame:
        return layout.latest(versions, MACHINE_KEY, "ts", "seq")

    return apply_by_series(deduplicate, reading_versions(telemetry))


def reading_times(telemetry: DataFrame) -> DataFrame:
    """Return the machine ID and timestamp of every row where both are non-null, including duplicates."""
    return telemetry.filter(has_key()).select(*READING_KEY)


def count_versions(telemetry: DataFrame) -> DataFrame:
    """Return deduplicated readings with ``n_versions``, the number of versions with distinct ``seq`` values."""

    def aggregate_versions(layout: Layout, versions: DataFrame) -> DataFrame:
        latest_exprs = (max_by(name, "seq").alias(name) for name in ("seq", *SENSORS))
        distinct_df = layout.distinct(versions, READING_KEY)
        return distinct_df.groupBy(*READING_KEY).agg(
            *latest_exprs, count("*").alias("n_versions")
        )

    return apply_by_series(aggregate_versions, reading_versions(telemetry))


def by_sensor(df: DataFrame, id_cols: Sequence[str], **templates: str) -> DataFrame:
    """Unpivot to one row per input row and sensor. ``smoothed="{}_avg"`` maps ``volt_avg`` etc. to ``smoothed``."""
    fields = ", ".join(
        f"{template} AS {name}"
        for name, template in {"sensor": "'{}'", **templates}.items()
    )
    structs = ", ".join(f"struct({fields.replace('{}', sensor)})" for sensor in SENSORS)
    return df.selectExpr(*id_cols, f"inline(array({structs}))")


def sensor_points(telemetry: DataFrame) -> DataFrame:
    """Return one row per non-null sensor value, numbered by ``point_no`` within each machine and sensor."""
    running_counts = {
        f"{name}_no": running_sum(f"int({name} IS NOT NULL)") for name in SENSORS
    }

    def add_counts(layout: Layout, versions: DataFrame) -> DataFrame:
        return layout.scan(
            layout.latest(versions, MACHINE_KEY, "ts", "seq"),
            MACHINE_KEY,
            ["ts"],
            running_counts,
        )

    df = by_sensor(
        apply_by_series(add_counts, reading_versions(telemetry)),
        READING_KEY,
        point_no="{}_no",
        value="{}",
    )
    return df.filter(col("value").isNotNull()).select(
        "machine_id", "sensor", "ts", "point_no", "value"
    )


def sample_by_global_stride(telemetry: DataFrame, stride: int) -> DataFrame:
    """Sample every ``stride``-th reading by global row number, ordered by ``machine_id`` and timestamp."""

    def add_row_numbers(layout: Layout, versions: DataFrame) -> DataFrame:
        return layout.numbered(
            layout.latest(versions, MACHINE_KEY, "ts", "seq"), MACHINE_KEY, ["ts"]
        ).drop("seq")

    numbered = materialize(
        apply_by_series(add_row_numbers, reading_versions(telemetry))
    )
    row_counts = materialize(
        numbered.groupBy(*MACHINE_KEY).agg(count("*").alias("size"))
    )
    layout = choose_layout(telemetry.sparkSession, row_counts.count())
    totals = layout.scan(row_counts, [], MACHINE_KEY, {"total": running_sum("size")})
    exprs = {
        "fleet_row_no": f"total - size + {ROW_NO}",
        "machine_row_no": ROW_NO,
        **{name: name for name in SENSORS},
    }
    return project(attach(numbered, totals, MACHINE_KEY), READING_KEY, exprs).filter(
        f"fleet_row_no % {stride} = 0"
    )


def get_latest_readings(telemetry: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` readings per machine, ranked by ``recency`` (1 is the most recent)."""
    # Up to this threshold, Spark applies the per-machine limit within each task before the shuffle.
    can_push_limit = limit <= int(
        telemetry.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )

    def select_latest(layout: Layout, versions: DataFrame) -> DataFrame:
        readings = with_expressions(
            layout.latest(versions, MACHINE_KEY, "ts", "seq"),
            {"_age": f"-{epoch_micros('ts')}"},
        )
        ranked = (WholeSeries() if can_push_limit else layout).numbered(
            readings, MACHINE_KEY, ["_age"]
        )
        return ranked.filter(f"{ROW_NO} <= {limit}")

    latest_df = apply_by_series(select_latest, reading_versions(telemetry))
    return latest_df.selectExpr(*READING_KEY, f"int({ROW_NO}) AS recency", *SENSORS)


def filter_first_machines(telemetry: DataFrame, n_machines: int) -> DataFrame:
    """Filter telemetry to the ``n_machines`` lowest machine IDs that have readings."""
    machine_ids = (
        reading_times(telemetry)
        .select(*MACHINE_KEY)
        .distinct()
        .orderBy(*MACHINE_KEY)
        .limit(n_machines)
    )
    max_machine_id = machine_ids.agg(F.max("machine_id")).first()[0]
    return telemetry.filter(col("machine_id") <= lit(max_machine_id))


def filter_machine_period(
    df: DataFrame, machine_id: int, start: str, end: str
) -> DataFrame:
    """Filter to one machine from ``start`` to ``end``, inclusive. Both predicates are pushed down to the scan."""
    in_period = col("ts").between(
        lit(start).cast("timestamp_ntz"), lit(end).cast("timestamp_ntz")
    )
    return df.filter((col("machine_id") == machine_id) & in_period)
