"""Store intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wearwatch.sources.folders import resolve_hadoop_path, size_in_bytes
from wearwatch.sources.tables import COMPACT_PARQUET_OPTIONS

BROADCAST_SETTING = "spark.wearwatch.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_HASHED_ROW = 64

_exit_stack = ExitStack()
atexit.register(_exit_stack.close)
_cleanup_stack: ContextVar[ExitStack] = ContextVar("cleanups", default=_exit_stack)


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_shared_folder(spark).rstrip('/')}/wearwatch-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The table lasts until its ``scratch_scope`` or the process exits.

    Unlike ``checkpoint()``, a Parquet table supports column pruning and gives the planner accurate size statistics.
    ``compact`` suits long runs of sorted rows: it delta-encodes timestamps and counters and uses stronger compression.
    """
    return _write(rows, new_scratch_path(rows.sparkSession), partition_by, compact)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, configured by ``spark.wearwatch.maxBroadcastBytes``."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_MAX_BROADCAST_BYTES)))


def materialize_with_size_check(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result along with whether it is small enough to broadcast."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    df = _write(rows, path)
    size = size_in_bytes(spark, path)
    limit = get_max_broadcast_bytes(spark)
    # Narrow rows are much larger in a hash table than on disk, so add per-row overhead. Skip the count for tiny files.
    return df, size <= limit // 64 or (
        size <= limit and size + _BYTES_PER_HASHED_ROW * df.count() <= limit
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it is small enough. For hot keys, see ``joins.attach``."""
    df, can_broadcast = materialize_with_size_check(rows)
    return broadcast(df) if can_broadcast else df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables that ``materialize`` writes within this context when it exits."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_and_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it materialized."""
    outer_stack = _cleanup_stack.get()
    with scratch_scope():
        df = build_df()
        _cleanup_stack.set(outer_stack)
        return materialize(df)


def _write(
    rows: DataFrame,
    new_path: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    _cleanup_stack.get().callback(
        _remove_scratch_dir, *resolve_hadoop_path(rows.sparkSession, new_path)
    )
    writer = rows.write.option("parquet.enable.dictionary", False).options(
        **(COMPACT_PARQUET_OPTIONS if compact else {})
    )
    writer.parquet(new_path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wearwatch-")
    _exit_stack.callback(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def _remove_scratch_dir(file_system: JavaObject, location: JavaObject) -> None:
    # The JVM may already have shut down at exit. A failed cleanup should not fail a completed job.
    with suppress(Py4JError, ConnectionError):
        file_system.delete(location, True)
