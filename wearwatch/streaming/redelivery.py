"""Cross-batch deduplication, using a per-batch ID log to distinguish redelivered rows from late arrivals."""

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from wearwatch.operators.joins import attach
from wearwatch.sources.folders import read_json, write_json
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import quarantine, replace_table

_MIN_ID = -(2**63)


def filter_first_deliveries(
    df: DataFrame, id_column: str, output_dir: str, batch_id: int
) -> DataFrame:
    """Return rows whose ID no earlier batch logged, including late arrivals, and quarantine the duplicates.

    IDs mostly increase, so the logs rarely need to be read. IDs at or below the high-water mark are candidate
    duplicates. The lookup starts at the first batch whose high-water mark reached the smallest candidate and is
    limited to the candidates' ID range.
    """
    if not batch_id:
        return df

    def read_high_water_mark(log_batch_id: int) -> int:
        return read_json(df.sparkSession, _marker_path(output_dir, log_batch_id))[
            "highest_id"
        ]

    candidate_ids = df.select(id_column).filter(
        col(id_column) <= read_high_water_mark(batch_id - 1)
    )
    min_id, max_id = candidate_ids.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return df
    batch_ids = range(
        bisect_left(range(batch_id), min_id, key=read_high_water_mark), batch_id
    )
    logged_ids = df.sparkSession.read.schema(f"{id_column} bigint").parquet(
        *(_log_path(output_dir, i) for i in batch_ids)
    )
    duplicate_ids = materialize(
        attach(
            logged_ids.filter(col(id_column).between(min_id, max_id)),
            candidate_ids.distinct(),
            [id_column],
        )
    )
    quarantine(
        attach(df, duplicate_ids, [id_column], "left_semi"),
        output_dir,
        f"redelivered/batch={batch_id}",
    )
    return attach(df, duplicate_ids, [id_column], "left_anti")


def log_deliveries(
    df: DataFrame, id_column: str, output_dir: str, batch_id: int
) -> None:
    """Log the IDs first seen in this batch and record the high-water mark.

    ``df`` must have one row per ID. A replayed batch overwrites its own log.
    """
    spark = df.sparkSession
    logged_ids = replace_table(
        df.select(id_column), _log_path(output_dir, batch_id), compact=True
    )
    previous_max_id = (
        read_json(spark, _marker_path(output_dir, batch_id - 1))["highest_id"]
        if batch_id
        else _MIN_ID
    )
    (max_id,) = logged_ids.agg(greatest(F.max(id_column), lit(previous_max_id))).first()
    write_json(spark, _marker_path(output_dir, batch_id), {"highest_id": max_id})


def _log_path(output_dir: str, batch_id: int) -> str:
    return f"{output_dir}/state/delivered/{batch_id}"


def _marker_path(output_dir: str, batch_id: int) -> str:
    return f"{_log_path(output_dir, batch_id)}.json"
