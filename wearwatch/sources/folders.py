"""File utilities that work on any file system Spark supports."""

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether a Spark write to this directory completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{table_path}/_SUCCESS")


def finished_at(spark: SparkSession, table_path: str) -> int | None:
    """Return when the last Spark write to this directory completed, in epoch milliseconds, or None if it didn't."""
    file_system, marker = resolve_hadoop_path(spark, f"{table_path}/_SUCCESS")
    return (
        file_system.getFileStatus(marker).getModificationTime()
        if file_system.exists(marker)
        else None
    )


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def latest_complete_partition(spark: SparkSession, path: str, name: str) -> int | None:
    """Return the highest ``n`` whose partition ``<path>/<name>=<n>`` is fully written, or None if there is none."""
    partition_values = (
        int(child.partition("=")[2])
        for child in children(spark, path)
        if child.startswith(f"{name}=")
    )
    return next(
        (
            n
            for n in sorted(partition_values, reverse=True)
            if is_write_complete(spark, f"{path}/{name}={n}")
        ),
        None,
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the file metadata under ``paths`` to detect added, removed or rewritten files. No content is read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    files_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record for a downstream job to read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON record at ``path``. Return None if the file is missing or was only partially written."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None
