"""Test that every job with a reference SQL query returns the same rows as that query."""

from functools import partial
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_jobs_concurrently, run_sql
from wearwatch.cli import JOBS

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

# One job per strategy for splitting a long series.
SERIES_SPLITTING_JOBS = [
    "clean_readings",
    "machine_coverage",
    "latest_readings",
    "training_table",
    "rolling_by_arrival",
    "stride_sample_global",
    "hours_since_event",
    "failure_labels_unsampled",
    "warning_intervals",
    "sensor_series",
    "seasonal_baseline",
    "stream_history",
]

SAMPLE_DATA_JOBS = [
    "upsert_telemetry",
    "append_event_files",
    "training_table",
    "decode_requests",
]


@pytest.fixture(scope="module")
def results(spark, fleet_dir):
    return run_jobs_concurrently(
        {name: partial(JOBS[name], spark, fleet_dir) for name in SQL_BY_JOB}
    )


@pytest.fixture(scope="module")
def split_results(splitting_spark, fleet_dir):
    return run_jobs_concurrently(
        {
            name: partial(JOBS[name], splitting_spark, fleet_dir)
            for name in SERIES_SPLITTING_JOBS
        }
    )


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    return run_jobs_concurrently(
        {name: partial(JOBS[name], spark, sample_dir) for name in SAMPLE_DATA_JOBS}
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_small_fleet(results, fleet_dir, name):
    expected = run_sql(SQL_BY_JOB[name], fleet_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", SERIES_SPLITTING_JOBS)
def test_matches_sql_with_long_series_split_into_blocks(split_results, fleet_dir, name):
    assert_same_rows(split_results[name].result(), run_sql(SQL_BY_JOB[name], fleet_dir))


@pytest.mark.parametrize("name", SAMPLE_DATA_JOBS)
def test_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(SQL_BY_JOB[name], sample_dir)
    )
