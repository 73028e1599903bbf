"""Shared job helpers for reading event logs, parsing deliveries, resolving output paths and caching steps."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wearwatch.ml.registry import Registry
from wearwatch.operators.events import encode_events
from wearwatch.schema import EVENT_LOGS
from wearwatch.sources.delivery import bad_lines, parse_lines
from wearwatch.sources.folders import finished_at, read_json, write_json
from wearwatch.sources.scratch import materialize, new_scratch_path
from wearwatch.sources.tables import quarantine, read_table

log = logging.getLogger("wearwatch")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark)


def read_events(
    spark: SparkSession, data_dir: str, kinds: Iterable[str] = tuple(EVENT_LOGS)
) -> DataFrame:
    """Read the event logs of the given kinds into one DataFrame with category codes."""
    return encode_events(
        {kind: read_table(spark, data_dir, EVENT_LOGS[kind][0]) for kind in kinds}
    )


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model registry, returning an empty DataFrame if it does not exist yet."""
    return Registry(spark, data_dir).versions()


def receive_delivery(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Parse and materialize the ``delivery_lines`` table, and quarantine invalid lines."""
    parsed = materialize(parse_lines(read_table(spark, data_dir, "delivery_lines")))
    quarantine(bad_lines(parsed), output_dir, "lines")
    return parsed


def run_step(
    spark: SparkSession,
    output_dir: str,
    name: str,
    inputs: str,
    step_fn: Callable[[], dict],
) -> dict:
    """Run a step and return its summary, or return the cached summary if it last completed with the same ``inputs``.

    If the summary has a ``folder`` entry, the step also reruns when that table has since been rewritten or deleted.
    """

    def get_output_write_time(summary: dict) -> int | None:
        return finished_at(spark, summary["folder"]) if "folder" in summary else None

    marker_path = f"{output_dir}/steps/{name}.json"
    cached = read_json(spark, marker_path)
    if (
        cached
        and cached["inputs"] == inputs
        and cached["product_time"] == get_output_write_time(cached["summary"])
    ):
        log.info("step %s is up to date", name)
        return cached["summary"]
    write_json(spark, marker_path, {"inputs": None})
    summary = step_fn()
    write_json(
        spark,
        marker_path,
        {
            "inputs": inputs,
            "summary": summary,
            "product_time": get_output_write_time(summary),
        },
    )
    return summary
