"""Read text files as numbered lines, so that a malformed line can be traced to its file and position."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    instr,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from wearwatch.functions.columns import project, summarise
from wearwatch.operators.joins import shuffle_partitions
from wearwatch.operators.series import choose_layout, running_sum
from wearwatch.sources.folders import resolve_hadoop_path
from wearwatch.sources.line_ledger import LineIdRegistry
from wearwatch.sources.scratch import materialize


def scan_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read lines from a file, or recursively from a directory, with the file metadata ``number_lines`` needs."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    root = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    full_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(
        full_path, nullif(instr(full_path, root), lit(0)) + len(root)
    )
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        coalesce(relative_path, substring_index(full_path, "/", -1)).alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def number_lines(raw_df: DataFrame, ids_after: int = 0) -> DataFrame:
    """Add ``line_no``, starting at 1 in each file, and ``line_id``, increasing across files in arrival order.

    Large files are read as parallel input splits, and numbering only needs the line count of each split.
    Small files are coalesced, since Spark would otherwise run a task and write an output file for every few of them.
    """
    spark = raw_df.sparkSession
    n_partitions = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    lines_df = materialize(
        raw_df.coalesce(n_partitions).withColumn(
            "position", monotonically_increasing_id()
        )
    )
    split_key = ["landed_at", "file_name", "split_start"]
    splits_df = materialize(
        summarise(
            lines_df, split_key, {"size": "count(*)", "last_position": "max(position)"}
        )
    )
    totals_df = choose_layout(spark, splits_df.count()).scan(
        splits_df, [], split_key, {"total": running_sum("size")}
    )
    offset_exprs = {
        "shift": "total - last_position",
        "before_file": "min(total - size) OVER (PARTITION BY file_name)",
    }
    number_exprs = {
        "line_id": f"position + shift + {ids_after}L",
        "line_no": "int(position + shift - before_file)",
    }
    return project(
        lines_df.join(project(totals_df, split_key, offset_exprs), split_key),
        ["file_name", "line_text"],
        number_exprs,
    )


def read_lines(spark: SparkSession, path: str, ids_after: int = 0) -> DataFrame:
    """Read numbered lines from a file, or recursively from a directory."""
    return number_lines(scan_lines(spark, spark.read, path), ids_after)


def read_lines_with_stable_ids(
    spark: SparkSession, path: str, registry: LineIdRegistry, ids_after: int = 0
) -> DataFrame:
    """Read lines like ``read_lines``, with a ``line_id`` that is stable across reads and never reused.

    The registry identifies files by their full path. New lines get IDs above its highest ID or ``ids_after``,
    whichever is greater.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    base_dir = file_system.makeQualified(
        hadoop_path if file_system.isDirectory(hadoop_path) else hadoop_path.getParent()
    )
    address_col = concat(lit(f"{base_dir.toString()}/"), "file_name")
    lines_df = read_lines(spark, path, max(registry.highest_id(), ids_after))
    identified_df = materialize(
        registry.identify(lines_df.withColumn("address", address_col))
    )
    registry.record(identified_df, registry.last_entry() + 1)
    return identified_df.select(*lines_df.columns)
