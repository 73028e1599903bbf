"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wearwatch.schema import TABLES
from wearwatch.sources.folders import exists

MAX_BATCH_BYTES_KEY = "spark.wearwatch.maxBatchBytes"
# Parquet options for long runs of sorted rows: delta encoding for timestamps and counters, plus stronger compression.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``schema.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits each micro-batch to about ``spark.wearwatch.maxBatchBytes`` of files.

    Without that setting, the whole backlog is one batch, so its rows are ordered however the files were written.
    """
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    return (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        if max_bytes
        else spark.readStream
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # The file source only accepts a path to a single file if it is written as a glob.
    return (
        create_file_stream_reader(spark)
        .schema(TABLES[name])
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def replace_table(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written files."""
    writer = rows.write.mode("overwrite").options(
        **(COMPACT_PARQUET_OPTIONS if compact else {})
    )
    # Some clusters disable the _SUCCESS marker, which ``is_write_complete`` relies on.
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose keys are not yet in the log at ``path``, and return the full log.

    Reruns are idempotent, even after a partial write. The duplicate check only reads the part of the log within the
    min/max range of the first key column in ``rows``.
    """
    reader = rows.sparkSession.read.schema(rows.schema)
    if exists(rows.sparkSession, path):
        existing_df = reader.parquet(path).where(
            col(keys[0]).between(*rows.agg(F.min(keys[0]), F.max(keys[0])).first())
        )
        rows = rows.join(existing_df, list(keys), "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return reader.parquet(path)


def quarantine(rows: DataFrame, output_dir: str, name: str) -> None:
    """Write rows that a job can't process to a quarantine table for inspection."""
    rows.write.mode("overwrite").parquet(f"{output_dir}/quarantine/{name}")


def write_replies(replies: DataFrame, path: str) -> None:
    """Write one ``{"request_id": ..., "reply": ...}`` line per row. ``reply`` must already be serialized JSON."""
    json_line = format_string('{"request_id": %s, "reply": %s}', "request_id", "reply")
    replies.select(json_line).write.mode("overwrite").text(path)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as metrics or weights, via Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
