"""Incremental refresh jobs that recompute stored results only for the machines affected by a delivery.

Loaded lines are persisted in the output directory, so each delivery is applied on top of the previous ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wearwatch.functions.columns import project, with_expressions
from wearwatch.ml.registry import Registry
from wearwatch.operators.features import feature_rows
from wearwatch.operators.joins import KeySet, attach
from wearwatch.operators.readings import has_key
from wearwatch.operators.series import latest_rows
from wearwatch.plans.anomalies import detected_errors
from wearwatch.plans.common import resolve_output_dir, read_events, receive_delivery
from wearwatch.plans.features import training_rows
from wearwatch.plans.scoring import predict_rows
from wearwatch.schema import MACHINE_KEY, READING_KEY, TABLES, TRAINING_SCHEMA
from wearwatch.session import run_in_parallel
from wearwatch.sources.change_log import log_changes
from wearwatch.sources.delivery import FEEDS, loaded, loaded_events
from wearwatch.sources.folders import read_json, write_json
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import append_new_rows, read_table, replace_table

__all__ = ["refresh_anomaly_store", "refresh_training_table", "score_delivery"]

_LAST_SEQ = 2**63 - 1
_PREDICTIONS_SCHEMA = "machine_id bigint, ts timestamp_ntz, model_version bigint, probability double, prediction int"
_AS_OLD = {"old_probability": "probability", "old_prediction": "prediction"}
_CHANGE = (
    "CASE WHEN old_prediction IS NULL THEN 'added' WHEN prediction IS NULL THEN 'removed' "
    "WHEN prediction > old_prediction THEN 'raised' WHEN prediction < old_prediction THEN 'cleared' ELSE 'same' END"
)


def refresh_anomaly_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rerun anomaly detection for machines with delivered readings and replace their stored anomalies."""
    output_dir = resolve_output_dir(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    store = KeyedTable(
        spark, f"{output_dir}/anomaly_store", TABLES["error_log"], MACHINE_KEY
    )
    setup_tasks = [
        partial(_ingest_delivery, spark, data_dir, output_dir, "telemetry"),
        partial(store.create, partial(detected_errors, telemetry)),
    ]
    (lines, affected_keys), _ = run_in_parallel(spark, setup_tasks)
    anomalies = detected_errors(_merged_telemetry(telemetry, lines, affected_keys))
    store.upsert(anomalies, clear=affected_keys.table)
    flagged = attach(
        store.read(),
        affected_keys.table.withColumn("refreshed", lit(True)),
        MACHINE_KEY,
        "left",
    )
    return flagged.fillna({"refreshed": False}).select(*anomalies.columns, "refreshed")


def refresh_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored training rows for machines affected by the delivery.

    All rows of an affected machine are replaced, because a late-arriving reading changes which rows are sampled and
    a late-arriving failure changes historical labels.
    """
    store, _ = _refresh_training_store(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    return store.read()


def score_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a delivery, rescore the affected machines, log the changes and report raised or cleared alarms.

    The first run stores and logs the pre-delivery predictions as a baseline. The result covers the whole fleet, with
    ``change`` set to ``added``, ``removed``, ``raised``, ``cleared`` or ``same`` for each row.
    Rows for the affected machines are persisted under ``delivery_reports``, so a rerun returns the same report.
    After a rollback, the restored model version logs only the changes since it was last served.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model = Registry(spark, data_dir).load()
    features, affected_keys = _refresh_training_store(spark, data_dir, output_dir)
    store = KeyedTable(
        spark, f"{output_dir}/predictions", _PREDICTIONS_SCHEMA, MACHINE_KEY
    )
    log = partial(
        log_changes,
        keys=READING_KEY,
        model_version=model.version,
        output_dir=output_dir,
        name="prediction_log",
    )
    store.create(lambda: log(predict_rows(features.read(before_version=1), model)))
    run_number = _resolve_upsert_number(
        f"{_delivery_digest(spark, data_dir)} {model.version}", store, output_dir
    )
    report_path = f"{output_dir}/delivery_reports/run={run_number}"
    if run_number == store.next_version():
        rescored = log(
            predict_rows(features.read(narrow=affected_keys.select_from), model),
            narrow=affected_keys.select_from,
        )
        previous = store.read(narrow=affected_keys.select_from)
        diff = project(previous, READING_KEY, _AS_OLD).join(
            rescored.drop("model_version"), list(READING_KEY), "full"
        )
        replace_table(with_expressions(diff, {"change": _CHANGE}), report_path)
        store.upsert(rescored, clear=affected_keys.table)
    unaffected = affected_keys.join_to(
        store.read(before_version=run_number), MACHINE_KEY, "left_anti"
    ).drop("model_version")
    return spark.read.parquet(report_path).unionByName(
        with_expressions(unaffected, _AS_OLD | {"change": "'same'"})
    )


def _delivery_digest(spark: SparkSession, data_dir: str) -> list:
    return list(
        read_table(spark, data_dir, "delivery_lines")
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )


def _resolve_upsert_number(delivery: str, store: KeyedTable, output_dir: str) -> int:
    """Return the last upsert number if ``delivery`` matches the last run; otherwise record and return the next one."""
    state_path = f"{output_dir}/last_delivery.json"
    state = read_json(store.spark, state_path)
    if not state or state["delivery"] != delivery:
        write_json(
            store.spark,
            state_path,
            state := {"delivery": delivery, "run": store.next_version()},
        )
    return state["run"]


def _refresh_training_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[KeyedTable, KeySet]:
    store = KeyedTable(
        spark,
        f"{output_dir}/training_store",
        TRAINING_SCHEMA,
        MACHINE_KEY,
        compact=True,
    )
    setup_tasks = [
        partial(_ingest_delivery, spark, data_dir, output_dir, *FEEDS),
        partial(store.create, partial(training_rows, spark, data_dir)),
    ]
    (lines, affected_keys), _ = run_in_parallel(spark, setup_tasks)
    telemetry = _merged_telemetry(
        read_table(spark, data_dir, "telemetry"), lines, affected_keys
    )
    events = read_events(spark, data_dir).unionByName(
        loaded_events(lines), allowMissingColumns=True
    )
    updates = latest_rows(loaded(lines, "machines"), MACHINE_KEY, "line_id").drop(
        "line_id"
    )
    machines = (
        read_table(spark, data_dir, "machines")
        .join(updates, "machine_id", "left_anti")
        .unionByName(updates)
    )
    store.upsert(
        feature_rows(telemetry, affected_keys.select_from(events), machines),
        clear=affected_keys.table,
    )
    return store, affected_keys


def _ingest_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, *feeds: str
) -> tuple[DataFrame, KeySet]:
    """Ingest a delivery and return all lines loaded so far, plus the machine IDs in this delivery's ``feeds``."""
    delivered = (
        receive_delivery(spark, data_dir, output_dir)
        .filter("status = 'loaded'")
        .drop("line_text")
    )
    affected_keys = KeySet(delivered.filter(col("feed").isin(*feeds)), "machine_id")
    return (
        append_new_rows(delivered, f"{output_dir}/loaded_lines", ["line_id"]),
        affected_keys,
    )


def _merged_telemetry(
    telemetry: DataFrame, lines: DataFrame, affected_keys: KeySet
) -> DataFrame:
    """Union stored and delivered telemetry for the affected machines, giving delivered readings the highest ``seq``.

    Downstream consumers keep only the latest version per machine and timestamp, so no join is needed to replace
    stored readings.
    """
    updates = affected_keys.select_from(
        loaded(lines, "telemetry").withColumnRenamed("line_id", "seq")
    )
    delivered = materialize(latest_rows(updates, READING_KEY, "seq"))
    stored = affected_keys.select_from(telemetry.filter(has_key()))
    if not telemetry.filter(col("seq") == _LAST_SEQ).isEmpty():
        # A stored row that already has the maximum seq would tie with its replacement, so drop superseded rows.
        stored = attach(
            stored, delivered.select(*READING_KEY), READING_KEY, "left_anti"
        )
    return stored.unionByName(delivered.withColumn("seq", lit(_LAST_SEQ)))
