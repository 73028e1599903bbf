"""Two streaming queries that monitor the scoring service. Neither depends on the order in which rows arrive."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.times import Horizon
from wearwatch.ml.registry import ServingModel
from wearwatch.ml.requests import predict_requests, prediction_rows
from wearwatch.operators.events import encode_events, is_usable
from wearwatch.operators.joins import KeySet
from wearwatch.operators.labels import first_failure_within
from wearwatch.operators.readings import has_key
from wearwatch.schema import MACHINE_KEY, READING_KEY
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import materialize
from wearwatch.streaming.redelivery import filter_first_deliveries, log_deliveries
from wearwatch.streaming.runner import BatchLog, start

_DAILY_COUNTS_KEY = (*MACHINE_KEY, "request_date")
_DAILY_COUNT_EXPRS = {
    "n_requests": "count(*)",
    "n_invalid": "count_if(predictions IS NULL)",
    "n_predictions": "sum(coalesce(array_size(predictions), 0))",
    "n_alarms": "sum(coalesce(array_size(array_remove(predictions, 0)), 0))",
}
_OUTCOMES_SCHEMA = (
    "request_id bigint, vector_no int, machine_id bigint, ts timestamp_ntz, prediction int, "
    "failed_at timestamp_ntz, y_1 int, day date"
)
_FAILURES = BatchLog("failures", "machine_id bigint, ts timestamp_ntz, day date")
# A date column enables file skipping, which Spark doesn't support on timestamp_ntz.
_DAY_EXPR = {"day": "date(ts)"}


def daily_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_daily_counts``."""
    schema = ", ".join(
        [
            "machine_id bigint, request_date date",
            *(f"{name} bigint" for name in _DAILY_COUNT_EXPRS),
        ]
    )
    return KeyedTable(spark, f"{output_dir}/daily_counts", schema, _DAILY_COUNTS_KEY)


def start_daily_counts(
    requests_df: DataFrame,
    model: ServingModel,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count requests, invalid request bodies, predictions and alarms per machine and day.

    Each request is counted once, however late it or its duplicates arrive. Seen IDs are logged on disk, so the query
    holds no in-memory state, and each batch only updates the counts of the days it affects.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = daily_counts_table(batch_df.sparkSession, output_dir)
        deduped_df = filter_first_deliveries(
            batch_df, "request_id", output_dir, batch_id
        ).distinct()
        predictions_df = materialize(
            with_expressions(
                predict_requests(deduped_df, model), {"request_date": "date(ts)"}
            )
        )
        counts_df = summarise(predictions_df, _DAILY_COUNTS_KEY, _DAILY_COUNT_EXPRS)
        get_affected_keys = cache(partial(KeySet, predictions_df, *_DAILY_COUNTS_KEY))
        existing_df = table.read(
            batch_id, lambda df: get_affected_keys().select_from(df)
        )
        totals_df = summarise(
            counts_df.unionByName(existing_df),
            _DAILY_COUNTS_KEY,
            {name: f"sum({name})" for name in _DAILY_COUNT_EXPRS},
        )
        table.upsert(totals_df, version=batch_id)
        log_deliveries(predictions_df, "request_id", output_dir, batch_id)

    return start(
        requests_df.filter(has_key()), output_dir, process_batch, trigger_interval
    )


def outcomes_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_outcomes``."""
    return KeyedTable(
        spark, f"{output_dir}/outcomes", _OUTCOMES_SCHEMA, ["request_id", "vector_no"]
    )


def start_outcomes(
    requests_df: DataFrame,
    failures_df: DataFrame,
    model: ServingModel,
    output_dir: str,
    trigger_interval: str | None = None,
    horizon: Horizon = Horizon(),
) -> StreamingQuery:
    """Join each prediction to the first failure of component 1 within its horizon, if any.

    Failures are often reported days late, when a watermarked join would already have evicted the prediction. Instead,
    each new failure triggers a recomputation of its machine's stored outcomes on the days it could affect.
    """
    near_interval = f"INTERVAL {horizon.near_hours} HOURS"
    far_interval = f"INTERVAL {horizon.far_hours} HOURS"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        table = outcomes_table(spark, output_dir)
        predictions_df = prediction_rows(
            predict_requests(
                batch_df.filter("request_id IS NOT NULL").distinct(), model
            )
        )
        new_failures_df = _FAILURES.append(
            with_expressions(batch_df.filter("request_id IS NULL"), _DAY_EXPR),
            output_dir,
            batch_id,
        )
        affected_df = table.read(
            batch_id,
            _get_machine_day_keys(
                new_failures_df, f"ts - {far_interval}", f"ts - {near_interval}"
            ).select_from,
        )
        to_label_df = materialize(
            predictions_df.union(affected_df.select(*predictions_df.columns))
        )
        candidate_failures_df = _get_machine_day_keys(
            to_label_df, f"ts + {near_interval}", f"ts + {far_interval}"
        ).select_from(_FAILURES.read(spark, output_dir))
        outcomes_df = first_failure_within(to_label_df, candidate_failures_df, horizon)
        table.upsert(
            with_expressions(
                outcomes_df, {"y_1": "int(failed_at IS NOT NULL)"} | _DAY_EXPR
            ),
            version=batch_id,
        )

    failure_times_df = (
        encode_events({"f": failures_df}).filter(is_usable([1])).select(*READING_KEY)
    )
    combined_df = requests_df.filter(has_key()).unionByName(
        failure_times_df, allowMissingColumns=True
    )
    return start(combined_df, output_dir, process_batch, trigger_interval)


def _get_machine_day_keys(df: DataFrame, start_expr: str, end_expr: str) -> KeySet:
    """Return the (machine, day) keys covered by each row's time range, from ``start_expr`` to ``end_expr``."""
    return KeySet(
        project(
            df,
            MACHINE_KEY,
            {"day": f"explode(sequence(date({start_expr}), date({end_expr})))"},
        ),
        *MACHINE_KEY,
        "day",
    )
