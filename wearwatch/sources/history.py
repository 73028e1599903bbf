"""Machine histories as CSV. Stores are partitioned by shard and machine, streaming output by batch and shard."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.operators.joins import shuffle_partitions
from wearwatch.operators.series import count_tasks
from wearwatch.schema import SENSORS
from wearwatch.sources.folders import children, resolve_hadoop_path, matches
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_small_dataframe

HISTORY_SCHEMA = "ts timestamp_ntz, machine_id bigint, " + ", ".join(
    f"{sensor} double, {sensor}_avg double, {sensor}_an boolean" for sensor in SENSORS
)

# Machine directories are sharded because a single directory with millions of entries can't be listed.
_NUM_SHARDS = 64


def history_columns(readings_df: DataFrame) -> list[Column]:
    """Return the history columns. Missing average columns default to the sensor value, missing anomaly flags to false.

    The timestamp is formatted as ``YYYY-MM-DD HH:MM:SS`` plus any fractional seconds.
    """
    exprs = {"ts": "string(ts)", "machine_id": "machine_id"}
    for sensor in SENSORS:
        avg_column = f"{sensor}_avg"
        anomaly_column = f"{sensor}_an"
        exprs[sensor] = sensor
        exprs[avg_column] = avg_column if avg_column in readings_df.columns else sensor
        exprs[anomaly_column] = (
            f"{anomaly_column} IS TRUE"
            if anomaly_column in readings_df.columns
            else "false"
        )
    return [F.expr(expr).alias(name) for name, expr in exprs.items()]


def save_history(readings_df: DataFrame, path: str, gathered: bool = False) -> None:
    """Overwrite only the partitions of the machines in ``readings_df``. Skewed machines are split across tasks.

    Set ``gathered`` to skip the shuffle if rows are already partitioned by machine, as after ``deduplicate_readings``.
    """
    partition_columns = {
        "shard": pmod("machine_id", lit(_NUM_SHARDS)),
        "machine": col("machine_id"),
    }
    partitioned_df = (
        readings_df if gathered else readings_df.hint("rebalance", "machine_id")
    )
    writer = (
        partitioned_df.select(*history_columns(readings_df))
        .withColumns(partition_columns)
        .write.partitionBy(*partition_columns)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(
        path, header=True
    )


def append_history(readings_df: DataFrame, path: str, batch_no: int) -> None:
    """Append a batch's readings, sorted by machine and time. A batch too large for one task is gzipped.

    Each task writes one file per shard from its own partition, so there is no shuffle and the file count scales with
    batch size rather than fleet size. Rows are sorted before they are expanded to the wider text format.
    """
    sharded_df = readings_df.withColumn("shard", pmod("machine_id", lit(_NUM_SHARDS)))
    history_df = sharded_df.sortWithinPartitions("shard", "machine_id", "ts").select(
        *history_columns(readings_df), "shard"
    )
    codec = (
        "gzip" if count_tasks(readings_df.sparkSession, readings_df.count()) else "none"
    )
    history_df.write.partitionBy("shard").mode("overwrite").csv(
        f"{path}/batch={batch_no}", header=True, compression=codec
    )


def read_history(
    spark: SparkSession, path: str, machine_id: int | None = None
) -> DataFrame:
    """Read all histories, or one machine's from only its store partition or stream shard. Empty if none is found.

    Spark's reader would list every machine's files on the driver. For full reads, executors instead list the shards and
    read the files in parallel. This requires a file system PyArrow can open directly; others fall back to Spark.
    """
    pattern = path
    if machine_id is not None:
        shard = f"shard={machine_id % _NUM_SHARDS}"
        pattern = f"{path}/{{{shard}/machine={machine_id},batch=*/{shard}}}"
    if not matches(spark, pattern):
        return create_small_dataframe(spark, [], HISTORY_SCHEMA)
    if machine_id is None and (uri := _arrow_uri(spark, path)):
        return _read_on_executors(
            spark, uri, [name for name in children(spark, path) if not _is_hidden(name)]
        )
    history_df = spark.read.csv(
        pattern, HISTORY_SCHEMA, header=True, mode="FAILFAST", recursiveFileLookup=True
    )
    return (
        history_df
        if machine_id is None
        else history_df.where(col("machine_id") == machine_id)
    )


def _arrow_uri(spark: SparkSession, path: str) -> str | None:
    """Return a directory's fully qualified URI, or None if PyArrow cannot access it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    try:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        return (
            uri if arrow_fs.get_file_info(root).type == fs.FileType.Directory else None
        )
    except (OSError, pa.ArrowException):
        return None


def _read_on_executors(spark: SparkSession, uri: str, shards: list[str]) -> DataFrame:
    # Read timestamps as strings and let Spark parse them, since Spark formatted them.
    schema = StructType.fromDDL(HISTORY_SCHEMA.replace("timestamp_ntz", "string"))
    folders_df = create_small_dataframe(spark, zip(shards), "folder string")
    files_df = materialize(
        folders_df.mapInArrow(partial(_list_files, uri), "file string")
    )
    repartitioned_df = files_df.repartition(shuffle_partitions(spark), "file")
    history_df = repartitioned_df.mapInArrow(
        partial(_read_files, uri, to_arrow_schema(schema)), schema
    )
    return history_df.withColumn("ts", col("ts").cast("timestamp_ntz"))


def _list_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        entries = file_system.get_file_info(
            fs.FileSelector(f"{root}/{folder}", recursive=True)
        )
        files = [
            entry.path
            for entry in entries
            if entry.size and not _is_hidden(entry.path.removeprefix(root))
        ]
        yield pa.record_batch({"file": pa.array(files, pa.string())})


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = fs.FileSystem.from_uri(uri)
    convert_options = csv.ConvertOptions(
        column_types=schema, include_columns=schema.names, null_values=[""]
    )
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with file_system.open_input_stream(file) as stream:
            yield from csv.open_csv(
                stream,
                csv.ReadOptions(use_threads=False),
                convert_options=convert_options,
            )


def _is_hidden(path: str) -> bool:
    """Return whether the path is a Spark metadata or temporary file, such as a checksum or uncommitted output."""
    return any(name.startswith(("_", ".")) for name in path.split("/"))
