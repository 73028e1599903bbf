"""Ingestion jobs that clean raw data, load deliveries and merge them into stored tables."""

import hashlib
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearwatch.functions.columns import project, summarise
from wearwatch.operators.events import is_usable
from wearwatch.operators.readings import count_versions, has_key, deduplicate_readings
from wearwatch.operators.validation import require_unique
from wearwatch.plans.common import resolve_output_dir, read_events, receive_delivery
from wearwatch.schema import MACHINE_KEY, READING_KEY, SENSORS
from wearwatch.session import run_in_parallel
from wearwatch.sources.delivery import (
    bad_lines,
    input_tables,
    loaded,
    parse_lines,
    with_feed,
)
from wearwatch.sources.fleet_stores import (
    AUDIT_SCHEMA,
    FleetStores,
    delivered_events,
    upsert_lines,
    start_table,
    stored_events,
)
from wearwatch.sources.folders import children, exists, fingerprint, is_write_complete
from wearwatch.sources.history import read_history, save_history
from wearwatch.sources.line_ledger import LineIdRegistry
from wearwatch.sources.tables import (
    append_new_rows,
    quarantine,
    read_table,
    replace_table,
    create_small_dataframe,
    table_path,
)
from wearwatch.sources.text_lines import read_lines, read_lines_with_stable_ids

__all__ = [
    "load_fleet_files",
    "stage_delivery",
    "clean_readings",
    "event_codes",
    "upsert_telemetry",
    "append_event_files",
    "upsert_machines",
    "apply_delivery",
    "ingest_successive_deliveries",
    "history_store",
]


def load_fleet_files(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str | None = None,
    line_id: Column | None = None,
    feed_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a directory of delivered CSV files into five typed tables, and quarantine invalid lines.

    Writes the tables to ``<output_dir>/tables``, which other jobs use as their input directory. Returns a ledger of
    all lines with their load status. By default, line IDs increase in arrival order. To use the source system's IDs,
    pass ``line_id`` as an expression over ``file_name`` and ``line_no``. ``feed_patterns`` assigns paths to feeds by
    regular expression; by default, the file or directory must be named after its feed.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    lines = with_feed(read_lines(spark, delivery_dir), feed_patterns)
    lines_with_ids = lines if line_id is None else lines.withColumn("line_id", line_id)
    ledger = replace_table(parse_lines(lines_with_ids), f"{output_dir}/ledger")
    tables = input_tables(ledger).items()
    write_tasks = [
        partial(replace_table, df, table_path(f"{output_dir}/tables", name))
        for name, df in tables
    ]
    run_in_parallel(
        spark,
        [*write_tasks, partial(quarantine, bad_lines(ledger), output_dir, "lines")],
    )
    key_exprs = {name: f"IF(status = 'loaded', {name}, NULL)" for name in READING_KEY}
    return project(
        ledger, ["line_id", "file_name", "line_no", "feed", "status"], key_exprs
    )


def stage_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str | None = None,
    feed_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage an incremental delivery of CSV files as the ``delivery_lines`` table for the upsert and refresh jobs.

    Pass the fleet's input directory as ``output_dir``. Its ``staged_lines`` registry keeps line IDs stable, so that
    downstream jobs recognise restaged lines even if their file was appended to or edited. New lines get new IDs.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    staging_path = table_path(output_dir, "delivery_lines")
    max_id = 0
    if exists(spark, staging_path):
        (max_id,) = (
            read_table(spark, output_dir, "delivery_lines")
            .selectExpr("coalesce(max(line_id), 0)")
            .first()
        )
    lines = read_lines_with_stable_ids(
        spark, delivery_dir, LineIdRegistry(spark, f"{output_dir}/staged_lines"), max_id
    )
    return replace_table(with_feed(lines, feed_patterns), staging_path)


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate telemetry to the latest version of each reading, and quarantine rows with null keys."""
    telemetry = read_table(spark, data_dir, "telemetry")
    quarantine(
        telemetry.filter(~has_key()), resolve_output_dir(spark, output_dir), "telemetry"
    )
    return count_versions(telemetry)


def event_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the three event logs, map categories to codes, and quarantine events with a null code."""
    events = read_events(spark, data_dir)
    quarantine(
        events.filter("code IS NULL"), resolve_output_dir(spark, output_dir), "events"
    )
    return events.withColumn("usable", is_usable())


def upsert_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered telemetry into the stored readings, so that corrections replace old values.

    Each reading retains its source line ID, so replaying an old delivery cannot overwrite a later correction.
    """
    initial = deduplicate_readings(read_table(spark, data_dir, "telemetry")).drop("seq")
    return _merge_feed(
        FleetStores(spark, resolve_output_dir(spark, output_dir)),
        "telemetry",
        initial,
        data_dir,
    )


def upsert_machines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered records into the machines table, keeping the row with the highest line ID per machine."""
    stores = FleetStores(spark, resolve_output_dir(spark, output_dir))
    merged = _merge_feed(
        stores, "machines", read_table(spark, data_dir, "machines"), data_dir
    )
    require_unique(stores.read("machines"), MACHINE_KEY, "the register")
    return merged


def append_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append delivered events to the log, skipping known line IDs. Identical events from different lines are kept."""
    output_dir = resolve_output_dir(spark, output_dir)
    if not is_write_complete(spark, path := f"{output_dir}/events"):
        replace_table(stored_events(read_events(spark, data_dir)), path)
    return append_new_rows(
        delivered_events(receive_delivery(spark, data_dir, output_dir)),
        path,
        ["line_id"],
    )


def apply_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str | None = None,
    line_id: Column | None = None,
    feed_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge a directory of CSV files into the five stores in ``output_dir`` and return a per-feed audit report.

    Files are identified by their name within the directory, and lines previously delivered under the same name are
    skipped. New events are appended, readings and machines are upserted by highest line ID, and invalid lines are
    quarantined once. The report contains line counts, plus a row count and control total read back from each store.
    The job is idempotent: reapplying an unchanged directory, e.g. after an interrupted run, returns the same report.

    See ``load_fleet_files`` for the options. Lines for which the ``line_id`` expression is null are dropped.
    """

    def read_delivery_lines(ids_after: int) -> DataFrame:
        lines = with_feed(read_lines(spark, delivery_dir, ids_after), feed_patterns)
        return (
            lines
            if line_id is None
            else lines.withColumn("line_id", line_id).dropna(subset="line_id")
        )

    delivery_id = hashlib.sha256(
        f"{delivery_dir.rstrip('/')} {fingerprint(spark, delivery_dir)}".encode()
    ).hexdigest()[:32]
    return FleetStores(spark, resolve_output_dir(spark, output_dir)).apply(
        delivery_id, read_delivery_lines
    )


def ingest_successive_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_dir: str | None = None,
    line_id: Column | None = None,
    feed_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Initialize the five stores from the input tables, apply each delivery, and return the combined audit report.

    Deliveries are subdirectories of ``deliveries_dir`` (default ``<data_dir>/deliveries``), processed in name order.
    Rerun whenever a new one arrives; previous deliveries are reported but not reapplied. See ``apply_delivery``.
    """
    stores = FleetStores(spark, resolve_output_dir(spark, output_dir))
    root = deliveries_dir or f"{data_dir}/deliveries"
    telemetry, machines = (
        read_table(spark, data_dir, name) for name in ("telemetry", "machines")
    )
    stores.start(
        lambda: deduplicate_readings(telemetry).drop("seq"),
        machines,
        read_events(spark, data_dir),
    )
    delivery_paths = (
        f"{root}/{name}"
        for name in children(spark, root)
        if not name.startswith(("_", "."))
    )
    audit_reports = (
        apply_delivery(spark, path, stores.folder, line_id, feed_patterns)
        for path in delivery_paths
    )
    return reduce(
        DataFrame.union, audit_reports, create_small_dataframe(spark, [], AUDIT_SCHEMA)
    )


def history_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each machine's history as CSV, then read it back and aggregate it. ``n_rows`` is 0 if it has no history."""
    path = f"{resolve_output_dir(spark, output_dir)}/history"
    save_history(
        deduplicate_readings(read_table(spark, data_dir, "telemetry")),
        path,
        gathered=True,
    )
    coverage_aggs = {"n_rows": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"}
    sum_aggs = {f"{sensor}_sum": f"sum({sensor})" for sensor in SENSORS}
    totals = summarise(read_history(spark, path), MACHINE_KEY, coverage_aggs | sum_aggs)
    machine_ids = read_table(spark, data_dir, "machines").select(*MACHINE_KEY)
    return totals.join(machine_ids, "machine_id", "full").fillna({"n_rows": 0})


def _merge_feed(
    stores: FleetStores, feed: str, initial: DataFrame, data_dir: str
) -> DataFrame:
    """Upsert one feed from ``delivery_lines`` into its table and return the table with each row's ``outcome``."""
    table = stores.tables[feed]
    parse_task = partial(receive_delivery, stores.spark, data_dir, stores.folder)
    parsed, _ = run_in_parallel(
        stores.spark, [parse_task, partial(start_table, table, lambda: initial)]
    )
    existing, keys = table.read(), list(table.keys)
    upserted = upsert_lines(table, loaded(parsed, feed)).select(*keys)
    updated = existing.join(upserted, keys, "left_semi").select(
        *keys, lit("updated").alias("outcome")
    )
    outcomes = upserted.join(updated, keys, "left").fillna({"outcome": "inserted"})
    return (
        table.read()
        .drop("line_id")
        .join(outcomes, keys, "left")
        .fillna({"outcome": "kept"})
    )
