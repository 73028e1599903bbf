"""Run streaming queries whose micro-batches write to multiple tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wearwatch.sources.folders import exists
from wearwatch.sources.scratch import scratch_scope
from wearwatch.sources.tables import replace_table, create_small_dataframe


def start(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(df, batch_id)`` for each micro-batch, at a trigger interval such as ``"1 minute"``.

    If ``every`` is omitted, the query processes all available data and stops. On restart, Spark replays the
    uncommitted batch with the same rows and batch ID.
    """

    def process_batch_with_cleanup(df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(df, batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch_with_cleanup).start()


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch. Writes are idempotent: a replayed batch overwrites its partition."""

    name: str
    schema: str
    compact: bool = False

    def append(self, df: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
        """Write one batch's partition and return a DataFrame backed by the written files."""
        return replace_table(
            df.select(*self._columns),
            f"{output_dir}/{self.name}/batch={batch_id}",
            self.compact,
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read all batches written so far, or return an empty DataFrame if the table does not exist."""
        path = f"{output_dir}/{self.name}"
        if not exists(spark, path):
            return create_small_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(path).select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
