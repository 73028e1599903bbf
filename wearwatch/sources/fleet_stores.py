"""Stores for the five feeds, with idempotent ingestion that tolerates redelivered, partial or malformed files."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.operators.series import latest_rows
from wearwatch.schema import MACHINE_KEY, READING_KEY, SENSOR_FIELDS, SENSORS, TABLES
from wearwatch.session import run_in_parallel
from wearwatch.sources.delivery import (
    EVENT_FEEDS,
    FEEDS,
    bad_lines,
    loaded,
    loaded_events,
    parse_lines,
)
from wearwatch.sources.folders import children, exists, is_write_complete
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.line_ledger import LineIdRegistry
from wearwatch.sources.scratch import materialize, scratch_scope
from wearwatch.sources.tables import quarantine, replace_table, create_small_dataframe

_EVENT_KEY = ("kind", *READING_KEY, "code")
_EVENTS_SCHEMA = "kind string, machine_id bigint, ts timestamp_ntz, code int, origin string, line_id bigint"
_LINE_COUNTS = {
    "n_lines": "count(*)",
    "n_new": "count_if(is_new)",
    "n_loaded": "count_if(is_new AND status = 'loaded')",
    "n_quarantined": "count_if(is_new AND startswith(status, 'bad_'))",
}
# Columns summed into each store's control total.
_VALUE_COLUMNS = {
    "telemetry": SENSORS,
    "machines": ["age"],
    **dict.fromkeys(EVENT_FEEDS, ["code"]),
}

AUDIT_SCHEMA = (
    "delivery_no int, feed string, n_lines bigint, n_new bigint, n_loaded bigint, n_quarantined bigint, "
    "stored_rows bigint, value_sum double"
)


def stored_events(events_df: DataFrame) -> DataFrame:
    """Convert coded events to the initial rows of an event log."""
    return project(
        events_df, _EVENT_KEY, {"origin": "'stored'", "line_id": "bigint(NULL)"}
    )


def delivered_events(parsed_df: DataFrame) -> DataFrame:
    """Convert the valid lines of the event feeds to rows to append to an event log."""
    return project(
        loaded_events(parsed_df),
        _EVENT_KEY,
        {"origin": "'delivered'", "line_id": "line_id"},
    )


def start_table(table: KeyedTable, rows: Callable[[], DataFrame]) -> None:
    """Seed a table unless already initialized. Seed rows have a null ``line_id``, so any line can overwrite them."""
    table.create(lambda: with_expressions(rows(), {"line_id": "bigint(NULL)"}))


def upsert_lines(table: KeyedTable, lines_df: DataFrame) -> DataFrame:
    """Upsert and return the line with the highest ``line_id`` per key, skipping keys stored with a higher id.

    Only stored rows with an id above the minimum incoming id can conflict. That predicate is pushed down to the scan,
    so a typical delivery, whose ids are all new, reads only the table's file footers.
    """
    keys, (min_line_id,) = list(table.keys), lines_df.agg(F.min("line_id")).first()
    latest_df = latest_rows(lines_df, keys, "line_id")
    if min_line_id is None:
        return latest_df
    stored_df = table.read(narrow=lambda df: df.filter(col("line_id") > min_line_id))
    joined_df = latest_df.join(
        project(stored_df, keys, {"stored_id": "line_id"}), keys, "left"
    )
    latest_df = materialize(
        joined_df.filter("stored_id IS NULL OR line_id >= stored_id").drop("stored_id")
    )
    table.upsert(latest_df)
    return latest_df


@dataclass(frozen=True)
class FleetStores:
    """The keyed tables ``readings`` and ``register``, one log per event feed, and their ingestion metadata.

    A delivery is staged first: its lines are parsed, flagged as new or seen using the ``ledger``, and persisted. All
    later steps are idempotent and read from the staging table, and the audit record in ``accounts`` is written last.
    An interrupted delivery is completed before the next one starts, even if its source files no longer exist.
    """

    spark: SparkSession
    folder: str

    @property
    def tables(self) -> dict[str, KeyedTable]:
        """The keyed tables, by feed. Each row records its source ``line_id``, if any."""
        readings_schema = (
            f"machine_id bigint, ts timestamp_ntz, {SENSOR_FIELDS}, line_id bigint"
        )
        machines_schema = f"{TABLES['machines']}, line_id bigint"
        return {
            "telemetry": KeyedTable(
                self.spark, f"{self.folder}/readings", readings_schema, READING_KEY
            ),
            "machines": KeyedTable(
                self.spark, f"{self.folder}/register", machines_schema, MACHINE_KEY
            ),
        }

    @property
    def ledger(self) -> LineIdRegistry:
        """The registry of ingested lines, with one entry per delivery."""
        return LineIdRegistry(self.spark, f"{self.folder}/line_ledger")

    def start(
        self,
        load_readings: Callable[[], DataFrame],
        machines_df: DataFrame,
        events_df: DataFrame,
    ) -> None:
        """Seed any uninitialized stores with the data that predates the first delivery."""
        steps = [partial(start_table, self.tables["telemetry"], load_readings)]
        steps.append(partial(start_table, self.tables["machines"], lambda: machines_df))
        for feed, kind in EVENT_FEEDS.items():
            if not is_write_complete(self.spark, path := self._log_part(feed, 0)):
                steps.append(
                    partial(
                        replace_table,
                        stored_events(events_df).filter(col("kind") == kind),
                        path,
                    )
                )
        run_in_parallel(self.spark, steps)

    def read(self, feed: str) -> DataFrame:
        """Read the current rows of a feed's store."""
        if feed in self.tables:
            return self.tables[feed].read()
        if not exists(self.spark, f"{self.folder}/{feed}"):
            return create_small_dataframe(self.spark, [], _EVENTS_SCHEMA)
        return (
            self.spark.read.schema(_EVENTS_SCHEMA)
            .parquet(f"{self.folder}/{feed}")
            .drop("delivery_no")
        )

    def apply(self, name: str, load_lines: Callable[[int], DataFrame]) -> DataFrame:
        """Ingest a delivery unless one with the same name was already ingested, and return its audit rows.

        ``load_lines`` takes the highest recorded line id and returns numbered lines with their ``feed``.
        """
        staged_dirs = children(self.spark, f"{self.folder}/staged")
        delivery = self._last_staged(
            [dir_name for dir_name in staged_dirs if dir_name.partition("-")[2] == name]
        )
        if not delivery:
            delivery_no = 1
            if last_delivery := self._last_staged(staged_dirs):
                delivery_no = self._complete(last_delivery) + 1
            delivery = f"{delivery_no:010d}-{name}"
            with scratch_scope():
                lines_df = load_lines(self.ledger.highest_id()).withColumn(
                    "address", col("file_name")
                )
                parsed_df = parse_lines(
                    self.ledger.identify(lines_df), "address", "is_new"
                )
                replace_table(parsed_df, f"{self.folder}/staged/{delivery}")
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(
            self._account(self._complete(delivery))
        )

    def _last_staged(self, deliveries: list[str]) -> str | None:
        fully_staged = (
            delivery
            for delivery in reversed(deliveries)
            if is_write_complete(self.spark, f"{self.folder}/staged/{delivery}")
        )
        return next(fully_staged, None)

    def _complete(self, delivery: str) -> int:
        """Apply a staged delivery to the stores, unless its audit record exists, and return its delivery number."""
        delivery_no = int(delivery.partition("-")[0])
        if is_write_complete(self.spark, self._account(delivery_no)):
            return delivery_no
        lines_df = self.spark.read.parquet(f"{self.folder}/staged/{delivery}")
        steps = [
            summarise(
                lines_df.filter(col("feed").isin(*FEEDS)), ["feed"], _LINE_COUNTS
            ).collect,
            partial(self.ledger.record, lines_df, delivery_no),
            partial(
                quarantine,
                bad_lines(lines_df.filter("is_new")),
                self.folder,
                f"lines/delivery_no={delivery_no}",
            ),
            *(
                partial(self._update, feed, lines_df.filter("is_new"), delivery_no)
                for feed in FEEDS
            ),
        ]
        with scratch_scope():
            count_rows, _, _, *totals = run_in_parallel(self.spark, steps)
        counts = dict.fromkeys(FEEDS, [0] * len(_LINE_COUNTS)) | {
            feed: values for feed, *values in count_rows
        }
        audit_rows = [
            (delivery_no, feed, *counts[feed], *total)
            for feed, total in zip(FEEDS, totals)
        ]
        replace_table(
            create_small_dataframe(self.spark, audit_rows, AUDIT_SCHEMA).coalesce(1),
            self._account(delivery_no),
        )
        return delivery_no

    def _update(
        self, feed: str, new_lines_df: DataFrame, delivery_no: int
    ) -> tuple[int, float]:
        """Write a delivery's lines to one store, and return the store's updated row count and control total."""
        if feed in self.tables:
            upsert_lines(self.tables[feed], loaded(new_lines_df, feed))
        else:
            replace_table(
                delivered_events(new_lines_df.filter(col("feed") == feed)),
                self._log_part(feed, delivery_no),
            )
        total_expr = " + ".join(
            f"coalesce(sum({column}), 0D)" for column in _VALUE_COLUMNS[feed]
        )
        return tuple(self.read(feed).selectExpr("count(*)", total_expr).first())

    def _log_part(self, feed: str, delivery_no: int) -> str:
        return f"{self.folder}/{feed}/delivery_no={delivery_no}"

    def _account(self, delivery_no: int) -> str:
        return f"{self.folder}/accounts/delivery={delivery_no}"
