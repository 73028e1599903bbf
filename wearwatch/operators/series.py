"""Ordered per-machine operations that handle data skew.

A window partitioned by machine needs a single shuffle, but sends each machine to one task. ``apply_by_series``
therefore counts rows per machine first and runs a transformation under two layouts with the same interface:

* ``WholeSeries`` for machines that fit in one task: plain windows, with the task count scaled to the row count.
* ``SplitSeries`` for skewed machines: rows are range-partitioned into blocks, windows run within each block, and
  one summary row per block propagates counts and running aggregates across block boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.operators.joins import attach
from wearwatch.schema import MACHINE_KEY
from wearwatch.sources.scratch import materialize_lookup, materialize

MAX_SERIES_ROWS = "spark.wearwatch.maxSeriesRows"
_DEFAULT_MAX_SERIES_ROWS = 1_000_000
TASK_ROWS = "spark.wearwatch.taskRows"
_DEFAULT_TASK_ROWS = 300_000

# Just under the 4,096-row threshold at which a window switches from an in-memory list to a spillable buffer.
_CHUNK_ROWS = 4000

ROW_NO = "row_no"
BLOCK = "_block"
CHUNK = "_chunk"
IS_OVERLAP = "_borrowed"
_POSITION = "_position"


def max_series_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one series that a single task should process."""
    return int(spark.conf.get(MAX_SERIES_ROWS, str(_DEFAULT_MAX_SERIES_ROWS)))


def _task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))


def count_tasks(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count at ``TASK_ROWS`` rows per task, or None if one task is enough.

    The count is rounded up to a multiple of the default parallelism. Spark sizes tasks by compressed bytes, but
    readings take tens of times more memory once sorted or hashed, so its tasks would grow with the fleet until they
    spill.
    """
    min_tasks = math.ceil(n_rows / _task_rows(spark))
    parallelism = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / parallelism) * parallelism if min_tasks > 1 else None


class Reach(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    BEFORE = auto()
    UP_TO = auto()
    ONWARD = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of the SQL expression ``value`` that can be merged across consecutive blocks.

    ``reach`` is the window frame. The remaining fields are SQL templates: the window aggregate, the per-block
    aggregate, and the function that merges a block's partial result with the carry-over from other blocks.
    """

    value: str
    reach: Reach
    aggregate: str
    block_total: str
    combine: str


def running_sum(value: str, reach: Reach = Reach.UP_TO) -> RunningAggregate:
    """Define a running sum over the window frame. The sum is null if the frame has no values."""
    return RunningAggregate(
        value, reach, "sum({0})", "sum({0})", "coalesce({0} + {1}, {0}, {1})"
    )


def running_min(value: str, reach: Reach = Reach.UP_TO) -> RunningAggregate:
    """Define a running minimum over the window frame."""
    return RunningAggregate(value, reach, "min({0})", "min({0})", "least({0}, {1})")


def running_max(value: str, reach: Reach = Reach.UP_TO) -> RunningAggregate:
    """Define a running maximum over the window frame."""
    return RunningAggregate(value, reach, "max({0})", "max({0})", "greatest({0}, {1})")


def backward_fill(value: str) -> RunningAggregate:
    """Define a backward fill, which replaces each null with the next non-null value."""
    first_in_block = f"min_by({{0}}, {_POSITION}) FILTER (WHERE {{0}} IS NOT NULL)"
    return RunningAggregate(
        value, Reach.ONWARD, "last({0}, true)", first_in_block, "coalesce({0}, {1})"
    )


def lag_column_name(column: str, offset: int) -> str:
    """Return the name that ``numbered`` uses for ``column`` lagged by ``offset`` rows."""
    return f"{column}_lag_{offset}" if offset else column


def _over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame})"


def _running_over_clause(
    keys: Sequence[str], order_by: Sequence[str], reach: Reach, inclusive: bool = True
) -> str:
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort order to look ahead instead.
    sort_exprs = (
        [f"{name} DESC" for name in order_by] if reach is Reach.ONWARD else order_by
    )
    frame_end = (
        "CURRENT ROW" if inclusive and reach is not Reach.BEFORE else "1 PRECEDING"
    )
    return _over_clause(
        keys, sort_exprs, f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    )


def _lag_exprs(lags: Mapping[str, int], over: str) -> dict[str, str]:
    return {
        lag_column_name(column, offset): f"lag({column}, {offset}) {over}"
        for column, max_lag in lags.items()
        for offset in range(1, max_lag + 1)
    }


@dataclass(frozen=True)
class WholeSeries:
    """Layout for series that each fit in one task. Chained operations share a single shuffle.

    A chain that starts with ``gather``, ``distinct`` or ``latest`` runs in ``n_tasks`` tasks, if set.
    """

    n_tasks: int | None = None

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys`` so that aggregations and windows whose keys include them share one shuffle."""
        return (
            df.repartition(self.n_tasks, *keys)
            if self.n_tasks
            else df.repartition(*keys)
        )

    def distinct(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition with ``gather`` and drop duplicate rows."""
        return self.gather(df, keys).distinct()

    def settle(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged. Only ``SplitSeries`` materializes expensive results, since it reads them twice."""
        return df

    def attach(
        self, df: DataFrame, keys: Sequence[str], attributes: DataFrame
    ) -> DataFrame:
        """Left-join one row per series. ``df`` needs no shuffle if it comes from another operation of this layout."""
        return df.join(attributes, list(keys), "left")

    def latest(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        version_col: str,
        extra_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the row with the highest ``version_col`` per ``keys`` and ``order_col``, none of which may be null.

        ``extra_df`` is left-joined and must be unique on ``keys`` and ``order_col``. The join is implemented as a union
        that sorts each extra row directly after its match, which avoids an additional shuffle.
        """
        extra_cols = (
            [name for name in extra_df.columns if name not in df.columns]
            if extra_df is not None
            else []
        )
        merged = (
            df.unionByName(extra_df, allowMissingColumns=True) if extra_cols else df
        )
        merged = self.gather(merged, keys) if self.n_tasks else merged
        over = _over_clause(keys, [order_col, f"{version_col} NULLS LAST"])
        next_matches = f"lead({order_col}) {over} <=> {order_col}"
        is_latest = f"{version_col} IS NOT NULL AND NOT ({next_matches} AND lead({version_col}) {over} IS NOT NULL)"
        extra_exprs = {
            name: f"IF({next_matches}, lead({name}) {over}, NULL)"
            for name in extra_cols
        }
        return (
            with_expressions(merged, {"_latest": is_latest, **extra_exprs})
            .filter("_latest")
            .drop("_latest")
        )

    def numbered(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lags: Mapping[str, int] | None = None,
        keep_blocks: bool = False,
    ) -> DataFrame:
        """Add a 1-based ``row_no`` per series, and the requested number of lag columns for each column in ``lags``."""
        over = _over_clause(keys, order_by)
        return with_expressions(
            df, {ROW_NO: f"bigint(row_number() {over})", **_lag_exprs(lags or {}, over)}
        )

    def scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        aggs: Mapping[str, RunningAggregate],
        keep_blocks: bool = False,
    ) -> DataFrame:
        """Add or replace columns with running aggregates."""
        exprs = {
            name: f"{agg.aggregate.format(agg.value)} {_running_over_clause(keys, order_by, agg.reach)}"
            for name, agg in aggs.items()
        }
        return with_expressions(df, exprs)


@dataclass(frozen=True)
class SplitSeries:
    """Layout that splits long series, ``total_rows`` rows in all, into blocks of up to about ``block_rows`` rows.

    Operations return the same results as in ``WholeSeries``. With ``keep_blocks`` they also add the ``BLOCK`` column,
    which lets a subsequent ``scan`` with the same ordering reuse the existing partitioning.
    """

    total_rows: int
    block_rows: int

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``df`` unchanged, so that aggregations can combine rows map-side before shuffling on finer keys."""
        return df

    def distinct(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop duplicate rows. Each task holds about one block of distinct rows, and duplicates use no extra memory.

        Without the repartition, each task would hash an entire file split or shuffle partition.
        """
        return df.repartition(
            self._count_blocks(df.sparkSession), *df.columns
        ).distinct()

    def latest(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        version_col: str,
        extra_df: DataFrame | None = None,
    ) -> DataFrame:
        """See ``WholeSeries.latest``."""
        latest_df = latest_rows(df, [*keys, order_col], version_col)
        return (
            latest_df
            if extra_df is None
            else latest_df.join(extra_df, [*keys, order_col], "left")
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, because sampling the block boundaries reads it a second time."""
        return materialize(df, compact=True)

    def attach(
        self, df: DataFrame, keys: Sequence[str], attributes: DataFrame
    ) -> DataFrame:
        """See ``WholeSeries.attach``."""
        return attach(df, attributes, keys, "left")

    def spread(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Range-partition the rows into one partition per block."""
        return df.repartitionByRange(self._count_blocks(df.sparkSession), *order_by)

    def blocks(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Add a ``BLOCK`` ID that increases monotonically within each series.

        Range boundaries are non-deterministic across evaluations, so the result is materialized before use.
        """
        sorted_df = self.spread(df, [*keys, *order_by]).sortWithinPartitions(
            *keys, *order_by
        )
        position_cols = {
            BLOCK: spark_partition_id(),
            _POSITION: monotonically_increasing_id(),
        }
        return materialize(sorted_df.withColumns(position_cols), compact=True)

    def by_block(self, blocks: DataFrame) -> DataFrame:
        """Assign each block its own partition. Hash partitioning would put several in one task and leave others idle."""
        return blocks.repartitionById(self._count_blocks(blocks.sparkSession), BLOCK)

    def numbered(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lags: Mapping[str, int] | None = None,
        keep_blocks: bool = False,
    ) -> DataFrame:
        """See ``WholeSeries.numbered``."""
        blocks = self.blocks(df, keys, order_by)
        block_stats = summarise(
            blocks, [*keys, BLOCK], {"_size": "count(*)", "_last": f"max({_POSITION})"}
        )
        offset_expr = f"sum(_size) {_running_over_clause(keys, [BLOCK], Reach.UP_TO)} - _last AS _shift"
        with_offsets = blocks.join(
            materialize_lookup(block_stats.selectExpr(*keys, BLOCK, offset_expr)),
            [*keys, BLOCK],
        )
        numbered_df = with_offsets.selectExpr(
            *df.columns, f"{_POSITION} + _shift AS {ROW_NO}", BLOCK
        )
        result = (
            self.lag_in_blocks(numbered_df.drop(BLOCK), keys, ROW_NO, lags)
            if lags
            else numbered_df
        )
        return result if keep_blocks else result.drop(BLOCK)

    def lag_in_blocks(
        self,
        df: DataFrame,
        keys: Sequence[str],
        row_no_col: str,
        lags: Mapping[str, int],
    ) -> DataFrame:
        """Like ``with_lags``, but with bounded task sizes. Each chunk becomes a ``BLOCK``, as with ``keep_blocks``."""
        n_tasks = self._count_blocks(df.sparkSession)
        return _lag_in_chunks(df, keys, row_no_col, lags, n_tasks).withColumnRenamed(
            CHUNK, BLOCK
        )

    def scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        aggs: Mapping[str, RunningAggregate],
        keep_blocks: bool = False,
    ) -> DataFrame:
        """See ``WholeSeries.scan``."""
        scan_blocks = (
            self._scan_in_place if BLOCK in df.columns else self._scan_new_blocks
        )
        partial_df, block_totals = scan_blocks(df, keys, order_by, aggs)
        carry_exprs, merge_exprs = {}, {}
        for name, agg in aggs.items():
            carry_col = f"_carried_{name}"
            carry_exprs[carry_col] = (
                f"{agg.aggregate.format(name)} {_running_over_clause(keys, [BLOCK], agg.reach, False)}"
            )
            merge_exprs[name] = agg.combine.format(name, carry_col)
        block_key = [*keys, BLOCK]
        carry_df = materialize_lookup(project(block_totals, block_key, carry_exprs))
        result = with_expressions(
            partial_df.join(carry_df, block_key), merge_exprs
        ).drop(_POSITION, *carry_exprs)
        return result if keep_blocks else result.drop(BLOCK)

    def _scan_new_blocks(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        aggs: Mapping[str, RunningAggregate],
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into blocks and return the rows with per-block running aggregates, and the block totals."""
        block_key = [*keys, BLOCK]
        blocks = self.blocks(df, keys, order_by)
        totals = {name: agg.block_total.format(agg.value) for name, agg in aggs.items()}
        return WholeSeries().scan(
            self.by_block(blocks), block_key, [_POSITION], aggs
        ), summarise(blocks, block_key, totals)

    def _scan_in_place(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        aggs: Mapping[str, RunningAggregate],
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``_scan_new_blocks``, but reuse existing blocks. A block's total is its final running aggregate."""
        block_key = [*keys, BLOCK]
        all_aggs = {**aggs, _POSITION: running_sum("1")}
        totals = {}
        for name, agg in aggs.items():
            inclusive_col = name
            if agg.reach is Reach.BEFORE:
                inclusive_col = f"_up_to_{name}"
                all_aggs[inclusive_col] = replace(agg, reach=Reach.UP_TO)
            totals[name] = (
                f"{'min_by' if agg.reach is Reach.ONWARD else 'max_by'}({inclusive_col}, {_POSITION})"
            )
        partial_df = self.settle(WholeSeries().scan(df, block_key, order_by, all_aggs))
        return partial_df.drop(*(all_aggs.keys() - aggs.keys())), summarise(
            partial_df, block_key, totals
        )

    def _count_blocks(self, spark: SparkSession) -> int:
        return max(
            math.ceil(self.total_rows / self.block_rows),
            spark.sparkContext.defaultParallelism,
        )


Layout = WholeSeries | SplitSeries


def choose_layout(
    spark: SparkSession, max_length: int, total_rows: int | None = None
) -> Layout:
    """Choose the layout for series of at most ``max_length`` rows."""
    return (
        WholeSeries()
        if max_length <= max_series_rows(spark)
        else _split_layout(spark, total_rows or max_length)
    )


def _split_layout(spark: SparkSession, total_rows: int) -> SplitSeries:
    """Create a split layout with blocks capped at the normal task size. Once a series is split, more blocks are cheap."""
    return SplitSeries(total_rows, min(max_series_rows(spark), _task_rows(spark)))


def apply_by_series(
    transform: Callable[..., DataFrame],
    *tables: DataFrame | None,
    keys: Sequence[str] = MACHINE_KEY,
    counts: DataFrame | None = None,
    longest_whole: float = math.inf,
) -> DataFrame:
    """Run ``transform(layout, *tables)`` separately on short and long series, and union the results.

    ``keys`` must be non-null in every table; a table that is None is passed through. The length of a series is its row
    count across all tables, including duplicates. Counting reads only the key columns, and skips the first table if
    ``counts`` provides ``n_rows`` values that sum to its row count per key. A transformation that holds an entire
    series in memory can set ``longest_whole`` to lower the threshold above which a series is treated as long.
    """
    spark = tables[0].sparkSession
    limit = max_series_rows(spark)
    first, *others = (
        project(table, keys, {"n_rows": "1L"}) for table in tables if table is not None
    )
    all_rows = reduce(
        DataFrame.union,
        others,
        first if counts is None else counts.select(*first.columns),
    )
    sizes = summarise(all_rows, keys, {"n_rows": "sum(n_rows)"})
    is_long = f"n_rows > {min(limit, longest_whole)}"
    n_short_rows, n_long_rows = sizes.selectExpr(
        f"sum(IF({is_long}, 0, n_rows))", f"sum(IF({is_long}, n_rows, 0))"
    ).first()
    whole_layout = WholeSeries(count_tasks(spark, n_short_rows or 0))
    if not n_long_rows:
        return transform(whole_layout, *tables)
    skewed_keys = materialize_lookup(sizes.filter(is_long).select(*keys))

    def filter_tables(join_type: str) -> list[DataFrame | None]:
        return [
            None if table is None else table.join(skewed_keys, list(keys), join_type)
            for table in tables
        ]

    short_result = transform(whole_layout, *filter_tables("left_anti"))
    return short_result.unionByName(
        transform(_split_layout(spark, n_long_rows), *filter_tables("left_semi"))
    )


def latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Duplicates are combined map-side before the shuffle."""
    return summarise(
        df,
        keys,
        {
            name: f"max_by({name}, {version_col})"
            for name in df.columns
            if name not in keys
        },
    )


def overlapping_chunks(
    df: DataFrame,
    keys: Sequence[str],
    row_no_col: str,
    lookback: int,
    size: int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Partition consecutively numbered rows into chunks that each include the preceding ``lookback`` rows.

    Adds a ``CHUNK`` ID and an ``IS_OVERLAP`` flag that marks rows copied from earlier chunks.
    """
    size = min(size, max_series_rows(df.sparkSession))
    chunk_id = f"({row_no_col} - 1) div {size}"
    exploded = with_expressions(
        df,
        {
            CHUNK: f"explode(sequence({chunk_id}, ({row_no_col} - 1 + {lookback}) div {size}))"
        },
    )
    return with_expressions(
        WholeSeries(n_tasks).gather(exploded, [*keys, CHUNK]),
        {IS_OVERLAP: f"{CHUNK} != {chunk_id}"},
    )


def with_lags(
    df: DataFrame, keys: Sequence[str], row_no_col: str, lags: Mapping[str, int]
) -> DataFrame:
    """Add lag columns, as ``numbered`` does, to series of any length that already have row numbers."""
    return _lag_in_chunks(df, keys, row_no_col, lags).drop(CHUNK)


def _lag_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    row_no_col: str,
    lags: Mapping[str, int],
    n_tasks: int | None = None,
) -> DataFrame:
    lookback = max(lags.values())
    chunks = overlapping_chunks(
        df, keys, row_no_col, lookback, max(_CHUNK_ROWS, 10 * lookback), n_tasks
    )
    lagged_df = with_expressions(
        chunks, _lag_exprs(lags, _over_clause([*keys, CHUNK], [row_no_col]))
    )
    return lagged_df.filter(f"NOT {IS_OVERLAP}").drop(IS_OVERLAP)
