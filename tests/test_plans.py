"""Regression tests for the physical plan properties that let the jobs scale."""

import re

import pytest

from wearwatch.operators.joins import KeySet
from wearwatch.operators.series import MAX_SERIES_ROWS
from wearwatch.plans import anomalies, features, quality, scoring, training
from wearwatch.sources.delivery import parse_lines
from wearwatch.sources.tables import read_table

# The JVM does not JIT-compile methods larger than this, and interpreting them makes a stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def planner(spark):
    """Return a session with AQE and auto-broadcast disabled, to get the static plans used for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_all_features_share_one_shuffle_of_readings(planner, fleet_dir, explain):
    plan = explain(features.training_rows(planner, fleet_dir))
    shuffles = sorted(
        re.sub(r"#\d+L?", "", partitioning)
        for partitioning in re.findall(r"Exchange (\w+(?:\(.*?\))?)", plan)
    )
    # The readings and the machines table are each shuffled by machine_id; the third shuffle aggregates event counts.
    assert shuffles == ["hashpartitioning(machine_id, 4)"] * 2 + [
        "hashpartitioning(machine_id, ts, 4)"
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        features.hours_since_event,
        features.failure_labels_unsampled,
        features.warning_intervals,
    ],
)
def test_time_range_jobs_avoid_joins_and_prune_sensor_columns(
    planner, fleet_dir, explain, job
):
    plan = explain(job(planner, fleet_dir))
    assert "Join" not in plan and "volt#" not in plan


def test_annotate_readings_uses_one_shuffle_and_one_arrow_pass(
    planner, fleet_dir, explain
):
    plan = explain(anomalies.annotate_readings(planner, fleet_dir))
    assert (plan.count("Exchange"), plan.count("InArrow"), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("job", [anomalies.seasonal_esd, anomalies.recursive_average])
def test_machines_are_batched_into_map_in_arrow_after_one_shuffle_and_sort(
    planner, fleet_dir, explain, job
):
    plan = explain(job(planner, fleet_dir))
    assert (
        plan.count("Exchange"),
        plan.count("Sort"),
        plan.count("MapInArrow"),
        plan.count("Groups"),
    ) == (1, 1, 1, 0)


def test_key_range_filters_are_pushed_down(planner, tmp_path, explain):
    days_df = planner.range(100).selectExpr(
        "id AS machine_id", "DATE '2015-10-01' + int(id) AS day"
    )
    days_df.write.parquet(str(tmp_path / "days"))
    filtered_df = KeySet(days_df.where("id IN (3, 5)"), *days_df.columns).select_from(
        planner.read.parquet(str(tmp_path / "days"))
    )
    plan = explain(filtered_df, "formatted")
    assert (
        "GreaterThanOrEqual(day,2015-10-04)" in plan
        and "LessThanOrEqual(machine_id,5)" in plan
    )
    assert filtered_df.count() == 2


def test_parameter_sweep_scans_and_shuffles_readings_once(planner, fleet_dir, explain):
    plan = explain(anomalies.detector_settings_sweep(planner, fleet_dir))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning(machine_id"),
    ) == (1, 1)


def test_lookup_filters_are_pushed_down(planner, fleet_dir, explain):
    plan = explain(quality.machine_period_errors(planner, fleet_dir), "formatted")
    assert "EqualTo(machine_id,1)" in plan and "GreaterThanOrEqual(ts," in plan


def test_latest_readings_applies_partial_window_limit_to_long_series(
    planner, fleet_dir, explain
):
    planner.conf.set(MAX_SERIES_ROWS, 1200)
    assert re.search(
        r"WindowGroupLimit .* 336, Partial",
        explain(quality.latest_readings(planner, fleet_dir)),
    )


def parse_delivery(spark, data_dir):
    return parse_lines(read_table(spark, data_dir, "delivery_lines"))


@pytest.mark.parametrize(
    "job",
    [
        parse_delivery,
        features.sensor_features,
        features.event_features,
        training.feature_matrix,
        scoring.holdout_report,
        scoring.backtest_models,
    ],
)
def test_generated_methods_stay_below_jit_size_limit(planner, fleet_dir, explain, job):
    planner.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(job(planner, fleet_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
