"""Ingest telemetry files as they arrive in a landing directory."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.columns import summarise, with_expressions
from wearwatch.operators.joins import KeySet
from wearwatch.schema import READING_KEY, SENSOR_FIELDS, SENSORS
from wearwatch.sources.delivery import bad_lines, loaded, parse_lines
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_file_stream_reader, quarantine
from wearwatch.sources.text_lines import number_lines, scan_lines
from wearwatch.streaming.runner import start

_LINE_IDS_PER_BATCH = 2**40


def readings_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_file_ingest``.

    The ``day`` column enables file skipping, which Spark doesn't support on ``timestamp_ntz``.
    """
    schema = f"machine_id bigint, ts timestamp_ntz, day date, line_id bigint, {SENSOR_FIELDS}, n_lines bigint"
    return KeyedTable(spark, f"{output_dir}/readings", schema, READING_KEY)


def start_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
    line_id: Column | None = None,
) -> StreamingQuery:
    """Watch a directory of telemetry CSV files, upsert their readings and quarantine malformed lines.

    Duplicate readings resolve to the line with the highest ``line_id``, which increases in arrival order by default.
    If the sender numbers its own lines, pass that number as an expression over ``file_name`` and ``line_no``.
    """
    agg_exprs = {name: f"max_by({name}, line_id)" for name in ("line_id", *SENSORS)} | {
        "n_lines": "sum(n_lines)"
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = number_lines(batch_df, batch_id * _LINE_IDS_PER_BATCH).withColumn(
            "feed", lit("telemetry")
        )
        lines_df = (
            lines_df if line_id is None else lines_df.withColumn("line_id", line_id)
        )
        parsed_df = materialize(parse_lines(lines_df))
        quarantine(bad_lines(parsed_df), output_dir, f"lines/batch={batch_id}")
        table = readings_table(batch_df.sparkSession, output_dir)
        incoming_df = with_expressions(
            loaded(parsed_df, "telemetry"), {"day": "date(ts)", "n_lines": "1"}
        )
        get_affected_keys = cache(partial(KeySet, incoming_df, *READING_KEY, "day"))
        existing_df = table.read(
            batch_id, lambda df: get_affected_keys().select_from(df)
        )
        table.upsert(
            summarise(
                incoming_df.unionByName(existing_df), [*READING_KEY, "day"], agg_exprs
            ),
            version=batch_id,
        )

    return start(
        scan_lines(spark, create_file_stream_reader(spark), landing_dir),
        output_dir,
        process_batch,
        trigger_interval,
    )
