"""Validate streaming readings and track per-machine state.

Each ``seq`` is processed once, in the first batch that delivers it, and each batch is processed in ``seq`` order. A row
is *accepted* if its timestamp is later than all of its machine's accepted readings, and is assigned the machine's next
``reading_no``. Every other row is *rejected* with a ``fault`` and leaves the reading history unchanged.

State is stored in keyed tables versioned by batch. A per-machine stateful function would send all rows for a hot key
to a single task, whereas here a batch is partitioned like any other table. Only the state of machines in the current
batch is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wearwatch.anomaly.sliding import SlidingTest
from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.values import finite
from wearwatch.operators.joins import KeySet, attach
from wearwatch.operators.series import (
    Layout,
    Reach,
    apply_by_series,
    running_max,
    running_sum,
)
from wearwatch.schema import MACHINE_KEY, READING_KEY, SENSOR_FIELDS, SENSORS
from wearwatch.session import run_in_parallel
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import quarantine
from wearwatch.streaming.redelivery import filter_first_deliveries, log_deliveries
from wearwatch.streaming.runner import BatchLog, start

WARM_UP_READINGS = SlidingTest().window

_MACHINES_SCHEMA = (
    f"machine_id bigint, n_accepted bigint, n_rejected bigint, last_ts timestamp_ntz, {SENSOR_FIELDS}, "
    "ready_since timestamp_ntz"
)
_RECENT_SCHEMA = (
    f"machine_id bigint, ts timestamp_ntz, reading_no bigint, {SENSOR_FIELDS}, slot int"
)
_MIN_SEQ = -(2**63)


@dataclass(frozen=True)
class Batch:
    """A deduplicated micro-batch, with ``reading_no`` set on accepted rows and ``fault`` on rejected rows."""

    rows: DataFrame
    output_dir: str
    number: int

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.filter("reading_no IS NOT NULL")

    @cached_property
    def machines(self) -> KeySet:
        """The keys of machines with accepted rows."""
        return KeySet(self.accepted, "machine_id")

    def set_rejected_aside(self) -> None:
        """Quarantine the rejected rows with their ``fault``."""
        quarantine(
            self.rows.filter("fault IS NOT NULL"),
            self.output_dir,
            f"rejected/batch={self.number}",
        )

    def append(self, log: BatchLog, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``log`` for this batch and return the rows read back from storage."""
        return log.append(df, self.output_dir, self.number)

    def load_state(self, name: str, schema: str) -> DataFrame:
        """Load the state that earlier batches saved under ``name`` for machines with accepted rows in this batch."""
        table = _state_table(self.rows.sparkSession, self.output_dir, name, schema)
        return table.read(self.number, lambda state: self.machines.select_from(state))

    def save_state(self, name: str, schema: str, state: DataFrame) -> None:
        """Upsert ``state`` into the named state table by machine key."""
        _state_table(self.rows.sparkSession, self.output_dir, name, schema).upsert(
            state, version=self.number
        )

    def latest(self, df: DataFrame, count: int) -> DataFrame:
        """Return the rows whose ``reading_no`` is among their machine's last ``count`` as of the end of this batch."""
        max_reading_nos = summarise(
            self.accepted, MACHINE_KEY, {"newest": "max(reading_no)"}
        )
        return (
            attach(df, max_reading_nos, MACHINE_KEY)
            .filter(f"reading_no > newest - {count}")
            .drop("newest")
        )

    def with_recent(self, lookback: int) -> DataFrame:
        """Union the accepted rows with their machines' previous ``lookback`` readings, which have a null ``seq``.

        History is stored in a ring buffer of ``lookback`` slots per machine, where each new reading overwrites the
        oldest. A batch writes one row per new reading, up to ``lookback`` per machine, and never rewrites older rows.
        """
        spark = self.rows.sparkSession
        name = f"recent_{lookback}"
        buffer = _state_table(spark, self.output_dir, name, _RECENT_SCHEMA, "slot")
        if buffer.next_version() < self.number:
            raise ValueError(
                f"the stream in {self.output_dir} began with another window; use a new output folder"
            )
        history = buffer.read(
            self.number, lambda state: self.machines.select_from(state)
        ).drop("slot")
        latest = self.latest(
            self.accepted.select(*READING_KEY, "reading_no", *SENSORS), lookback
        )
        buffer.upsert(
            with_expressions(latest, {"slot": f"int(try_mod(reading_no, {lookback}))"}),
            version=self.number,
        )
        return self.accepted.unionByName(history, allowMissingColumns=True)


def _telemetry_to_arrivals(telemetry: DataFrame) -> DataFrame:
    return telemetry.select(
        "seq",
        *READING_KEY,
        *map(finite, SENSORS),
        lit(None).cast("string").alias("fault"),
    )


def start_admission_stream(
    stream: DataFrame,
    output_dir: str,
    batch_handler: Callable[[Batch], object] = lambda batch: None,
    every: str | None = None,
    warm_up: int = WARM_UP_READINGS,
    to_arrivals: Callable[[DataFrame], DataFrame] = _telemetry_to_arrivals,
) -> StreamingQuery:
    """Start a query that validates each micro-batch, upserts machine state and passes the batch to ``batch_handler``.

    Rows whose ``seq`` appeared in an earlier batch are redeliveries and are quarantined without further processing.
    ``to_arrivals`` maps the remaining rows to ``seq``, ``machine_id``, ``ts``, the sensor columns and ``fault``. A row
    with a non-null ``fault`` is always rejected. Additional columns are passed through.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        arrivals = to_arrivals(
            filter_first_deliveries(batch_df, "seq", output_dir, batch_id)
        )
        get_machine_keys = cache(partial(KeySet, arrivals, "machine_id"))
        table = _state_table(spark, output_dir, "machines", _MACHINES_SCHEMA)
        machine_state = table.read(
            batch_id, lambda state: get_machine_keys().select_from(state)
        )
        batch = Batch(
            materialize(validate_arrivals(arrivals, machine_state), compact=True),
            output_dir,
            batch_id,
        )
        tasks = [
            lambda: batch_handler(batch),
            lambda: table.upsert(
                _compute_machine_updates(batch.rows, machine_state, warm_up),
                version=batch_id,
            ),
            lambda: log_deliveries(batch.rows, "seq", output_dir, batch_id),
        ]
        run_in_parallel(spark, tasks)

    return start(stream, output_dir, process_batch, every)


def read_machines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the row counts, latest reading and warm-up completion time for each machine with accepted readings."""
    return (
        _state_table(spark, output_dir, "machines", _MACHINES_SCHEMA)
        .read()
        .filter("n_accepted > 0")
    )


def validate_arrivals(arrivals: DataFrame, machine_state: DataFrame) -> DataFrame:
    """Deduplicate by ``seq`` and assign each row a ``reading_no`` or ``fault``, resuming from ``machine_state``."""
    # Rows with a null machine_id form a separate series, which is partitioned like any other if it is large.
    key_exprs = {
        "_machine": "coalesce(machine_id, 0)",
        "_nameless": "machine_id IS NULL",
    }
    keys = list(key_exprs)
    fault_expr = (
        "CASE WHEN fault IS NOT NULL THEN fault WHEN _nameless OR ts IS NULL THEN 'the machine or the time is missing' "
        "WHEN ts <= _latest THEN 'the time is not after the previous reading' END"
    )

    def validate_series(layout: Layout, df: DataFrame) -> DataFrame:
        deduplicated = layout.latest(df, keys, "seq", "seq")
        previous_max_ts = running_max("IF(fault IS NULL, ts, NULL)", Reach.BEFORE)
        with_max_ts = layout.scan(
            deduplicated, keys, ["seq"], {"_latest": previous_max_ts}, keep_blocks=True
        )
        n_accepted = running_sum("coalesce(_before, int(fault IS NULL))")
        return layout.scan(
            with_expressions(with_max_ts, {"fault": fault_expr}),
            keys,
            ["seq"],
            {"_count": n_accepted},
        )

    # Seed each machine's running aggregates with a state row that sorts before its arrivals.
    seed_rows = project(
        machine_state,
        MACHINE_KEY,
        {"seq": f"{_MIN_SEQ}L", "ts": "last_ts", "_before": "n_accepted"},
    )
    seeded_arrivals = with_expressions(
        arrivals.unionByName(seed_rows, allowMissingColumns=True), key_exprs
    )
    validated = apply_by_series(validate_series, seeded_arrivals, keys=keys).filter(
        "_before IS NULL"
    )
    return project(
        validated, arrivals.columns, {"reading_no": "IF(fault IS NULL, _count, NULL)"}
    )


def _compute_machine_updates(
    batch_df: DataFrame, machine_state: DataFrame, warm_up: int
) -> DataFrame:
    """Merge a batch with its machines' previous state and return the updated state."""
    state_exprs = {
        "n_accepted": "coalesce(reading_no, 0)",
        "n_rejected": "bigint(reading_no IS NULL)",
        "last_ts": "IF(reading_no IS NULL, NULL, ts)",
        "ready_since": f"IF(reading_no = {warm_up}, ts, NULL)",
    }
    agg_exprs = {
        "n_accepted": "max(n_accepted)",
        "n_rejected": "sum(n_rejected)",
        "last_ts": "max(last_ts)",
        **{sensor: f"max_by({sensor}, last_ts)" for sensor in SENSORS},
        "ready_since": "max(ready_since)",
    }
    updates = project(
        batch_df.filter("machine_id IS NOT NULL"), [*MACHINE_KEY, *SENSORS], state_exprs
    )
    return summarise(
        updates.unionByName(machine_state, allowMissingColumns=True),
        MACHINE_KEY,
        agg_exprs,
    )


def _state_table(
    spark: SparkSession, output_dir: str, name: str, schema: str, *extra_keys: str
) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/state/{name}", schema, [*MACHINE_KEY, *extra_keys]
    )
