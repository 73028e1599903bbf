"""Change log that records each prediction when it first appears and whenever it changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wearwatch.functions.columns import project, with_expressions
from wearwatch.sources.folders import latest_complete_partition
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import replace_table


def log_changes(
    rows: DataFrame,
    keys: Sequence[str],
    model_version: int,
    output_dir: str,
    name: str,
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Log a model version's new and changed predictions to ``<name>/run=<n>`` and return all ``rows``, materialized.

    Changes are detected only against a per-version state table holding the last logged digest for each key. Rolling
    back to an earlier version therefore logs no duplicates, nor does a key that was missing from an intermediate run.
    When processing a subset of machines, pass ``narrow`` to filter the digests and avoid shuffling the rest.

    A run is committed once its log entries are fully written. If it fails before that, the next run overwrites it.
    If it fails right after, the next run upserts its digests.
    """
    spark = rows.sparkSession
    log_path = f"{output_dir}/{name}"
    digest_expr = {
        "digest": f"xxhash64({', '.join(column for column in rows.columns if column not in keys)})"
    }
    schema = ", ".join(map(" ".join, project(rows, keys, digest_expr).dtypes))

    def get_digest_table(version: int) -> KeyedTable:
        return KeyedTable(
            spark, f"{output_dir}/state/{name}/version={version}", schema, keys
        )

    def upsert_digests(run_no: int) -> DataFrame:
        entries_df = spark.read.schema(rows.schema).parquet(f"{log_path}/run={run_no}")
        if first_row := entries_df.select("model_version").first():
            get_digest_table(first_row.model_version).upsert(
                project(entries_df, keys, digest_expr), version=run_no
            )
        return entries_df

    if (last_run_no := latest_complete_partition(spark, log_path, "run")) is not None:
        upsert_digests(last_run_no)
    digest_table = get_digest_table(model_version)
    # The digest table also tracks runs that have since been moved out of the log.
    run_no = max(
        0 if last_run_no is None else last_run_no + 1, digest_table.next_version()
    )
    if not digest_table.next_version():
        replace_table(rows, f"{log_path}/run={run_no}")
        return upsert_digests(run_no)
    current_df = materialize(rows)
    changed_df = with_expressions(current_df, digest_expr).join(
        digest_table.read(narrow=narrow), [*keys, "digest"], "left_anti"
    )
    replace_table(changed_df.select(*rows.columns), f"{log_path}/run={run_no}")
    upsert_digests(run_no)
    return current_df
