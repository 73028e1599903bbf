"""Exact and approximate medians of sensor values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour

from wearwatch.functions.columns import project, summarise
from wearwatch.operators.readings import by_sensor, reading_versions
from wearwatch.operators.series import Layout, SplitSeries, apply_by_series, running_sum
from wearwatch.schema import MACHINE_KEY, SENSORS
from wearwatch.sources.scratch import materialize_lookup, materialize

# The rank error of percentile_approx is at most 1 / _ACCURACY of the group size.
_ACCURACY = 500
_ESTIMATED_MEDIAN = f"percentile_approx({{}}, 0.5, {_ACCURACY})"

_COUNTS = {f"{name}_count": f"count({name})" for name in SENSORS}
_CENTRES = {f"{name}_centre": _ESTIMATED_MEDIAN.format(name) for name in SENSORS}

_HOUR_GROUP = (*MACHINE_KEY, "hour_of_day")
_BASELINE_KEY = (*MACHINE_KEY, "sensor", "hour_of_day")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n_points`` and the exact ``median`` of a non-null column for groups of any size. Reads ``df`` twice.

    Spark's built-in median collects each group in one task. Instead, a quantile sketch first bounds the median.
    Values outside the bounds are only counted, so only about 1% of the values are shuffled and ranked.
    """
    margin = 3 / _ACCURACY
    bounds_expr = f"percentile_approx({value_col}, array({0.5 - margin}, {0.5 + margin}), {_ACCURACY})"
    bounds_df = materialize_lookup(
        summarise(df, keys, {"n_points": "count(*)", "_bracket": bounds_expr})
    )
    bucket_expr = (
        f"CASE WHEN {value_col} < _bracket[0] THEN double('-inf') WHEN {value_col} > _bracket[1] THEN double('inf') "
        f"ELSE {value_col} END"
    )
    group_cols = [*keys, "n_points"]
    bucketed_df = project(
        df.join(bounds_df, list(keys)), group_cols, {"_level": bucket_expr}
    )
    histogram_df = materialize(
        summarise(bucketed_df, [*group_cols, "_level"], {"_count": "count(*)"})
    )

    def add_cumulative_counts(layout: Layout, counts_df: DataFrame) -> DataFrame:
        return layout.scan(
            counts_df, keys, ["_level"], {"_through": running_sum("_count")}
        )

    ranked_df = apply_by_series(add_cumulative_counts, histogram_df, keys=keys)
    middle_df = ranked_df.filter(
        "2 * _through >= n_points AND 2 * (_through - _count) <= n_points"
    )
    return summarise(
        middle_df, group_cols, {"median": "min(_level) / 2 + max(_level) / 2"}
    )


def hourly_medians(telemetry: DataFrame) -> DataFrame:
    """Compute the exact median (``expected``) for each machine, sensor and hour of day."""

    def compute_medians(layout: Layout, versions_df: DataFrame) -> DataFrame:
        readings_df = _with_hour(layout, versions_df)
        if isinstance(layout, SplitSeries):
            points_df = by_sensor(
                materialize(readings_df), _HOUR_GROUP, value="{}"
            ).filter("value IS NOT NULL")
            return exact_median(points_df, _BASELINE_KEY, "value")
        sorted_values_df = summarise(
            readings_df,
            _HOUR_GROUP,
            {name: f"sort_array(collect_list({name}))" for name in SENSORS},
        )
        unpivoted_df = by_sensor(sorted_values_df, _HOUR_GROUP, sorted="{}").filter(
            "size(sorted) > 0"
        )
        median_expr = "sorted[int((size(sorted) - 1) div 2)] / 2 + sorted[int(size(sorted) div 2)] / 2"
        return project(
            unpivoted_df,
            _BASELINE_KEY,
            {"n_points": "bigint(size(sorted))", "median": median_expr},
        )

    return apply_by_series(
        compute_medians, reading_versions(telemetry)
    ).withColumnRenamed("median", "expected")


def estimate_hourly_medians(telemetry: DataFrame) -> DataFrame:
    """Approximate ``hourly_medians`` in one pass using mergeable sketches, with a rank error of at most 0.2%."""

    def estimate_medians(layout: Layout, versions_df: DataFrame) -> DataFrame:
        return summarise(
            _with_hour(layout, versions_df), _HOUR_GROUP, _COUNTS | _CENTRES
        )

    wide_df = apply_by_series(estimate_medians, reading_versions(telemetry))
    unpivoted_df = by_sensor(
        wide_df, _HOUR_GROUP, n_points="{}_count", expected="{}_centre"
    )
    return unpivoted_df.filter("n_points > 0").select(
        *_BASELINE_KEY, "n_points", "expected"
    )


def estimate_spread(telemetry: DataFrame) -> DataFrame:
    """Estimate each series' median (``centre``) and median absolute deviation (``spread``) to within 0.2% in rank."""
    mad_exprs = {
        f"{name}_spread": _ESTIMATED_MEDIAN.format(f"abs({name} - {name}_centre)")
        for name in SENSORS
    }

    def estimate_mad(layout: Layout, versions_df: DataFrame) -> DataFrame:
        readings_df = layout.settle(
            layout.latest(versions_df, MACHINE_KEY, "ts", "seq").select(
                *MACHINE_KEY, *SENSORS
            )
        )
        with_medians_df = readings_df.join(
            materialize_lookup(summarise(readings_df, MACHINE_KEY, _CENTRES)),
            "machine_id",
        )
        return summarise(
            with_medians_df, [*MACHINE_KEY, *_CENTRES], _COUNTS | mad_exprs
        )

    wide_df = apply_by_series(estimate_mad, reading_versions(telemetry))
    return by_sensor(
        wide_df,
        MACHINE_KEY,
        n_points="{}_count",
        centre="{}_centre",
        spread="{}_spread",
    ).filter("n_points > 0")


def _with_hour(layout: Layout, versions_df: DataFrame) -> DataFrame:
    readings_df = layout.latest(versions_df, MACHINE_KEY, "ts", "seq")
    return readings_df.select(*MACHINE_KEY, hour("ts").alias("hour_of_day"), *SENSORS)
