"""Data quality and profiling jobs that run on the input tables before training."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearwatch.functions.codes import error_label
from wearwatch.operators.coverage import (
    estimate_daily_keys,
    machine_extents,
    machines_per_time,
)
from wearwatch.operators.events import reconcile_replacements, find_unmatched_events
from wearwatch.operators.readings import (
    filter_first_machines,
    filter_machine_period,
    get_latest_readings,
    deduplicate_readings,
)
from wearwatch.operators.validation import (
    KEYED_TABLES,
    count_readings,
    feature_file_report,
    find_duplicate_join_keys,
)
from wearwatch.plans.common import log, resolve_output_dir, read_events
from wearwatch.schema import READING_KEY, TABLES
from wearwatch.sources.folders import exists, write_json
from wearwatch.sources.tables import (
    read_table,
    replace_table,
    create_small_dataframe,
    table_path,
)
from wearwatch.sources.text_lines import read_lines

__all__ = [
    "check_feature_files",
    "check_feature_folder",
    "check_join_keys",
    "reconcile_maintenance",
    "unmatched_events",
    "machine_coverage",
    "reporting_times",
    "approx_distinct_keys",
    "latest_readings",
    "first_machines",
    "machine_period_errors",
]


def check_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the column count of each labelled CSV file in ``feature_lines`` and count malformed records."""
    reader = spark.read.schema(TABLES["feature_lines"])
    return _check_column_counts(
        spark, table_path(data_dir, "feature_lines"), reader.parquet
    )


def check_feature_folder(spark: SparkSession, path: str) -> DataFrame:
    """Validate column counts and count malformed records in a labelled CSV file or all files under a directory."""
    return _check_column_counts(spark, path, partial(read_lines, spark))


def check_join_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return duplicate keys that would cause join fan-out, and write a pass/fail result for each table."""
    reading_counts = count_readings(read_table(spark, data_dir, "telemetry"))
    return report_join_keys(
        reading_counts, data_dir, resolve_output_dir(spark, output_dir)
    )


def report_join_keys(
    reading_counts: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    """Run the ``check_join_keys`` validation using precomputed reading counts."""
    spark = reading_counts.sparkSession
    reports_dir = f"{output_dir}/reports"
    events = read_events(spark, data_dir, "mf")
    machines = read_table(spark, data_dir, "machines")
    duplicates = replace_table(
        find_duplicate_join_keys(reading_counts, events, machines),
        f"{reports_dir}/repeated_keys",
    )
    counts = dict(duplicates.groupBy("table_name").count().take(len(KEYED_TABLES)))
    results = {
        name: {"passed": name not in counts, "repeated_keys": counts.get(name, 0)}
        for name in KEYED_TABLES
    }
    write_json(spark, f"{reports_dir}/key_checks.json", results)
    log.info("key checks: %s", results)
    return duplicates


def reconcile_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify routine replacements (``left_only``), unrepaired failures (``right_only``) and repairs (``both``)."""
    return reconcile_replacements(read_events(spark, data_dir, "mf"))


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that do not contribute to any feature, with the reason for each."""
    return find_unmatched_events(
        read_events(spark, data_dir), read_table(spark, data_dir, "telemetry")
    )


def machine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, time range and longest outage for each machine."""
    return machine_extents(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "machines"),
    )


def reporting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the machines that reported at each distinct timestamp."""
    return machines_per_time(read_table(spark, data_dir, "telemetry"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct machine and reading counts as a cheap check for outages and redeliveries."""
    return estimate_daily_keys(read_table(spark, data_dir, "telemetry"))


def latest_readings(spark: SparkSession, data_dir: str, count: int = 336) -> DataFrame:
    """Return the latest ``count`` readings per machine, defaulting to the online anomaly test's window size."""
    return get_latest_readings(read_table(spark, data_dir, "telemetry"), count)


def first_machines(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return all deduplicated readings for the ``count`` lowest machine IDs, as a sample for trial runs."""
    return deduplicate_readings(
        filter_first_machines(read_table(spark, data_dir, "telemetry"), count)
    ).drop("seq")


def machine_period_errors(
    spark: SparkSession,
    data_dir: str,
    machine_id: int = 1,
    start: str = "2015-01-01",
    end: str = "2016-01-01",
) -> DataFrame:
    """Return one machine's logged errors in a time range, mapping sensor names to error labels."""
    errors = filter_machine_period(
        read_table(spark, data_dir, "error_log"), machine_id, start, end
    )
    return errors.select(*READING_KEY, error_label(col("error_id")).alias("error_id"))


def _check_column_counts(
    spark: SparkSession, path: str, read: Callable[[str], DataFrame]
) -> DataFrame:
    """Build the feature file report for ``path``.

    A missing path logs a warning and returns an empty report. Like an invalid file, it should not fail the build.
    """
    if exists(spark, path):
        return feature_file_report(read(path))
    log.warning("there are no feature files at %s", path)
    return feature_file_report(
        create_small_dataframe(spark, [], TABLES["feature_lines"])
    )
