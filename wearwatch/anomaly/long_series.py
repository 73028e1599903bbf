"""Exact distributed ESD test for series that don't fit in one task.

Spark range-partitions the residuals, which are stored in sorted *pages*. The test's steps are split into *segments*
that run in parallel, each reading only the pages it may need: both tails, the median, and both edges of the MAD
window. Segments are only scheduled while the pages' min/max statistics show that another outlier is possible.

A segment needs to know how many earlier removals came from the low side. It starts from an estimate and is rerun
until its start matches the previous segment's end. A run from a nearby start quickly converges to the true removal
sequence, so two or three passes are typical; every pass finalizes at least one more segment.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wearwatch.anomaly.esd import (
    FLAT_MAD,
    MAD_TO_SIGMA,
    EsdTest,
    Ranks,
    median,
    median_abs_deviation,
    nearest_window_start,
)
from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.operators.series import SplitSeries
from wearwatch.sources.scratch import materialize_lookup, materialize
from wearwatch.sources.tables import create_small_dataframe

_PAGES_PER_SEGMENT = 8

# A series is paged as two halves, each sorted from its tail inward, so that ties are ordered earliest first on
# both sides. The sort key, ``depth``, is the residual multiplied by the side.
_LOW_SIDE, _HIGH_SIDE = 1, -1
_PAGE_KEY = ("series_id", "side", "first_time")
_SEGMENT_KEY = ("series_id", "first_step")


@dataclass(frozen=True)
class _SegmentTask:
    """A segment starting from the rank range ``[lo, hi)``, with search bounds for the start of the MAD window."""

    first_step: int
    steps: int
    lo: int
    hi: int
    run_from: int
    run_to: int


def _build_schema(bigint_columns: Sequence[str], **column_types: str) -> str:
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            dict.fromkeys(bigint_columns, "bigint") | column_types
        ).items()
    )


_TASK_COLUMNS = tuple(field.name for field in fields(_SegmentTask))
_RANKED_PAGE_COLUMNS = (*_PAGE_KEY, "detector_no", "n_points", "skipped")
_PAGES_SCHEMA = _build_schema(
    [*_PAGE_KEY, "size"],
    first_depth="double",
    last_depth="double",
    depths="binary",
    times="binary",
)
_PLAN_SCHEMA = _build_schema([*_RANKED_PAGE_COLUMNS, *_TASK_COLUMNS])
_SEGMENT_RESULT_SCHEMA = _build_schema(
    [*_SEGMENT_KEY, "lo", "lo_end", "flat_step", "step", "low_time", "high_time"],
    low_depth="double",
    high_depth="double",
)


def long_series_outliers(
    layout: SplitSeries,
    residuals: DataFrame,
    series: DataFrame,
    tests: Sequence[EsdTest],
) -> DataFrame:
    """Return the rows of ``residuals`` that are outliers in their series, once per ``detector_no`` that flags them.

    ``residuals`` has ``series_id``, ``time`` in microseconds and a ``residual`` whose median is zero. ``series`` has
    one row per ``series_id`` and test, with ``n_points`` and a ``detector_no`` that indexes ``tests``. All tests of a
    series read the same pages.
    """
    # Page size scales with the square root of the row count to keep both segments and the page index small.
    page_size = max(
        1,
        max(layout.block_rows // 4, math.isqrt(layout.total_rows))
        // _PAGES_PER_SEGMENT,
    )
    pages = _build_pages(layout, residuals, page_size)
    series = materialize_lookup(series)
    # Give each (series, test) pair its own series_id while the segments run.
    test_pages = with_expressions(
        pages.join(series, "series_id"),
        {"series_id": f"series_id * {len(tests)} + detector_no"},
    )
    decode_exprs = {
        "detector_no": f"int(series_id % {len(tests)})",
        "series_id": f"series_id div {len(tests)}",
    }
    cutoffs = materialize_lookup(
        with_expressions(
            _outlier_cutoffs(_run_all_segments(test_pages, page_size, tests)),
            decode_exprs,
        )
    )
    is_outlier = (
        "residual < low_depth OR (residual = low_depth AND time <= low_time) "
        "OR -residual < high_depth OR (-residual = high_depth AND time <= high_time)"
    )
    return (
        residuals.join(cutoffs, "series_id")
        .where(is_outlier)
        .select(*residuals.columns, "detector_no")
    )


def _build_pages(
    layout: SplitSeries, residuals: DataFrame, page_size: int
) -> DataFrame:
    def paginate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        for key, points in (
            pd.concat(pdfs).groupby(["series_id", "side"]) if pdfs else ()
        ):
            order = np.lexsort([points["time"], points["depth"]])
            boundaries = range(page_size, len(order), page_size)
            pages = zip(
                *(
                    np.split(points[name].to_numpy()[order], boundaries)
                    for name in ("depth", "time")
                )
            )
            yield pd.DataFrame(
                (
                    *key,
                    times[0],
                    len(depths),
                    depths[0],
                    depths[-1],
                    depths.tobytes(),
                    times.tobytes(),
                )
                for depths, times in pages
            )

    # Assign zero residuals to both sides so that each has at least half of the points.
    side_expr = f"explode(IF(residual = 0, array({_LOW_SIDE}, {_HIGH_SIDE}), array(-int(signum(residual)))))"
    with_side = project(residuals, ["*"], {"side": side_expr})
    with_depth = with_side.selectExpr(
        "series_id", "side", "side * residual AS depth", "time"
    )
    return layout.settle(
        layout.spread(with_depth, with_depth.columns).mapInPandas(
            paginate_partition, _PAGES_SCHEMA
        )
    )


def _run_all_segments(
    pages: DataFrame, page_size: int, tests: Sequence[EsdTest]
) -> DataFrame:
    """Return the ``_run_segment`` results, iterating until each required segment starts where the previous one ends."""

    def plan_tasks(index: pd.DataFrame, segment_bounds: pd.DataFrame) -> pd.DataFrame:
        summary = _SeriesSummary(index, page_size, tests[index["detector_no"].iloc[0]])
        known_bounds = {
            segment.first_step: (segment.lo, segment.lo_end)
            for segment in segment_bounds.itertuples()
        }
        plans = [
            plan
            for start in summary.open_legs(known_bounds)
            for plan in summary.plan_leg(*start)
        ]
        return pd.concat(plans) if plans else pd.DataFrame()

    def run_task(task_pages: pd.DataFrame) -> pd.DataFrame:
        return _run_segment(task_pages, tests[task_pages["detector_no"].iloc[0]])

    page_indexes = pages.drop("depths", "times").groupBy("series_id")
    page_data = pages.drop("detector_no", "n_points")
    results = create_small_dataframe(
        pages.sparkSession, [], f"{_SEGMENT_RESULT_SCHEMA}, pass_no int"
    )
    for pass_no in count():
        segment_bounds = _latest_segment_results(results.where("step IS NULL")).select(
            *_SEGMENT_KEY, "lo", "lo_end"
        )
        tasks = materialize_lookup(
            page_indexes.cogroup(segment_bounds.groupBy("series_id")).applyInPandas(
                plan_tasks, _PLAN_SCHEMA
            )
        )
        if tasks.isEmpty():
            return _latest_segment_results(results)
        new_results = (
            page_data.join(tasks, list(_PAGE_KEY))
            .groupBy("series_id", *_TASK_COLUMNS)
            .applyInPandas(run_task, _SEGMENT_RESULT_SCHEMA)
        )
        results = results.unionByName(
            materialize(project(new_results, ["*"], {"pass_no": str(pass_no)}))
        )


def _latest_segment_results(results: DataFrame) -> DataFrame:
    """Return each segment's rows from the latest pass that ran it, so a pass only has to write its own results."""
    last_pass_exprs = {
        "last_pass": f"max(pass_no) OVER (PARTITION BY {', '.join(_SEGMENT_KEY)})"
    }
    return project(results, ["*"], last_pass_exprs).where("pass_no = last_pass")


def _outlier_cutoffs(results: DataFrame) -> DataFrame:
    """Return the depth and time of the least extreme outlier on each side, for each series with outliers."""
    segments = summarise(
        results.where("step IS NULL"),
        [*_SEGMENT_KEY, "lo", "lo_end"],
        {"flat_step": "min(flat_step)"},
    )
    # Segments that proved unnecessary may have a stale start; ignore all results from the first such segment onward.
    is_misaligned = (
        "lo != lag(lo_end) OVER (PARTITION BY series_id ORDER BY first_step)"
    )
    stop_candidates = project(
        segments, ["series_id"], {"stop": f"IF({is_misaligned}, first_step, flat_step)"}
    )
    stop_steps = materialize_lookup(
        summarise(stop_candidates, ["series_id"], {"stop": "min(stop)"})
    )
    cutoff_exprs = {
        name: f"max_by({name}, step)"
        for name in ("low_depth", "low_time", "high_depth", "high_time")
    }
    return summarise(
        results.join(stop_steps, "series_id").where("stop IS NULL OR step < stop"),
        ["series_id"],
        cutoff_exprs,
    )


class _SeriesSummary:
    """Page-level statistics (size, min and max) of a series, used to plan its segments."""

    def __init__(self, index: pd.DataFrame, page_size: int, test: EsdTest) -> None:
        self.page_size = page_size
        self.test = test
        self.size = int(index["n_points"].iloc[0])
        self.steps = test.steps(self.size)
        self.leg_steps = _PAGES_PER_SEGMENT * page_size
        index = index.sort_values(["first_depth", "first_time"])
        index["skipped"] = index.groupby("side")["size"].cumsum() - index["size"]
        low_pages = index[
            (index["side"] == _LOW_SIDE) & (index["skipped"] < self.size // 2)
        ]
        high_pages = index[
            (index["side"] == _HIGH_SIDE) & (index["skipped"] < (self.size + 1) // 2)
        ][::-1]
        self.pages = pd.concat([low_pages, high_pages])
        self.first_ranks = np.concatenate(
            [
                low_pages["skipped"],
                [self.size // 2],
                self.size - high_pages["skipped"][:-1],
            ]
        )
        self.lowest = np.concatenate(
            [low_pages["first_depth"], -high_pages["last_depth"]]
        )
        self.highest = np.concatenate(
            [low_pages["last_depth"], -high_pages["first_depth"]]
        )

    def open_legs(
        self, known_bounds: dict[int, tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(first_step, lo)`` for each segment to run next, given the ``(lo, lo_end)`` of earlier runs."""
        if not self.steps:
            return
        estimates = self._coarse_walk()
        min_threshold = self._harmless_distance()
        lo = 0
        for first_step in range(0, self.steps, self.leg_steps):
            hi = self.size - first_step + lo
            steps = min(self.leg_steps, self.steps - first_step)
            min_centre, max_centre = self._centres(lo, hi, self.steps - first_step)
            if (
                max(max_centre - self._at_least(lo), self._at_most(hi - 1) - min_centre)
                < min_threshold
            ):
                return
            lo_start, lo_end = known_bounds.get(
                first_step, (None, estimates[(first_step + steps) // self.page_size])
            )
            if lo_start != lo:
                yield first_step, lo
            # From a nearby start, assume a one-sided run stays one-sided and any other run ends at the same rank.
            is_one_sided = lo_start is not None and lo_end - lo_start in (0, steps)
            lo = (
                lo + lo_end - lo_start
                if is_one_sided
                else int(np.clip(lo_end, lo, lo + steps))
            )

    def plan_leg(self, first_step: int, lo: int) -> Iterator[pd.DataFrame]:
        """Yield the pages required by each task of a segment.

        The MAD window can shift a long way when the median crosses a gap in the values. Its candidate start ranks
        are then split across several tasks.
        """
        hi = self.size - first_step + lo
        steps = min(self.leg_steps, self.steps - first_step)
        min_length = (hi - lo - steps) // 2 + 1
        max_length = (hi - lo) // 2 + 1
        min_centre, max_centre = self._centres(lo, hi, steps)
        min_start = int(
            nearest_window_start(
                self._at_most, min_centre, max_length, lo, hi - steps - max_length
            )
        )
        max_start = int(
            nearest_window_start(
                self._at_least, max_centre, min_length, lo + steps, hi - min_length
            )
        )
        for run_from in range(min_start, max_start + 1, 2 * self.leg_steps):
            task = _SegmentTask(
                first_step,
                steps,
                lo,
                hi,
                run_from,
                min(run_from + 2 * self.leg_steps - 1, max_start),
            )
            rank_ranges = [
                (lo - 1, lo + steps),
                (hi - steps, hi),
                ((lo + hi - steps) // 2, (lo + hi + steps) // 2),
                (task.run_from, task.run_to + 1),
                (task.run_from + min_length - 2, task.run_to + max_length),
            ]
            required_pages = {
                page
                for first, last in self._page_of(rank_ranges)
                for page in range(first, last + 1)
            }
            yield self.pages.iloc[sorted(required_pages)][
                list(_RANKED_PAGE_COLUMNS)
            ].assign(**asdict(task))

    def _coarse_walk(self) -> np.ndarray:
        """Estimate the successive values of ``lo`` by removing one page of points at a time."""
        pages = self.pages.iloc[
            self._page_of(np.arange(0, self.size + self.page_size, self.page_size))
        ]
        values = (pages["side"] * pages["first_depth"]).to_numpy()
        times = pages["first_time"].to_numpy()
        return (
            self.test.peel(
                values.take, times.take, 0, len(pages), self.steps // self.page_size
            )[0]
            * self.page_size
        )

    def _harmless_distance(self) -> float:
        """Return a distance from the median below which no step is significant.

        The MAD is at least half the width of the narrowest interval containing half of the points.
        """
        min_remaining = self.size - self.steps
        last_ranks = self.first_ranks + min_remaining // 2 - 1
        min_width = (self._at_least(last_ranks) - self.highest)[
            last_ranks < self.size
        ].min()
        return (
            self.test.limits(min_remaining)
            * MAD_TO_SIGMA
            * max(min_width / 2, FLAT_MAD)
        )

    def _centres(self, lo: int, hi: int, steps: int) -> tuple[float, float]:
        """Return bounds on the median over ``steps`` removals from the rank range ``[lo, hi)``."""
        return median(self._at_least, lo, hi - steps), median(
            self._at_most, lo + steps, hi
        )

    def _page_of(self, rank: Ranks) -> Ranks:
        return self.first_ranks[1:].searchsorted(rank, side="right")

    def _at_least(self, rank: Ranks) -> np.ndarray:
        return self.lowest[self._page_of(rank)]

    def _at_most(self, rank: Ranks) -> np.ndarray:
        return self.highest[self._page_of(rank)]


def _run_segment(pages: pd.DataFrame, test: EsdTest) -> pd.DataFrame:
    """Return one row per significant step with the last points removed, plus an end-state row with a null ``step``.

    A task whose search bounds miss the true MAD window overestimates the MAD, so no task reports false positives.
    """
    series_id, n_points, *task_fields = (
        pages[["series_id", "n_points", *_TASK_COLUMNS]].iloc[0].tolist()
    )
    task = _SegmentTask(*task_fields)
    ranks, residuals, times = _unpack_pages(pages)

    def value_at(rank: Ranks) -> np.ndarray:
        return residuals.take(ranks.searchsorted(rank), mode="clip")

    def time_at(rank: Ranks) -> np.ndarray:
        return times.take(ranks.searchsorted(rank), mode="clip")

    lo, hi = test.peel(value_at, time_at, task.lo, task.hi, task.steps)
    mad = median_abs_deviation(value_at, lo[:-1], hi[:-1], (task.run_from, task.run_to))
    flat_step = min(task.first_step + np.flatnonzero(mad < FLAT_MAD), default=None)
    significant_steps = np.flatnonzero(
        test.significant(value_at, lo[:-1], hi[:-1], mad)
    )
    last_low = lo[significant_steps + 1] - 1
    last_high = hi[significant_steps + 1]
    columns = {
        "step": pd.array(task.first_step + significant_steps),
        "low_depth": np.where(last_low >= 0, value_at(last_low), -np.inf),
        "low_time": pd.array(time_at(last_low)),
        "high_depth": np.where(last_high < n_points, -value_at(last_high), -np.inf),
        "high_time": pd.array(time_at(last_high)),
    }
    result = pd.DataFrame(columns).reindex(range(len(significant_steps) + 1))
    return result.assign(
        series_id=series_id,
        first_step=task.first_step,
        lo=task.lo,
        lo_end=lo[-1],
        flat_step=flat_step,
    )


def _unpack_pages(pages: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize pages into arrays of ranks, residuals and times, sorted by rank."""
    chunks = []
    for page in pages.itertuples():
        offsets = page.skipped + np.arange(page.size)
        ranks = offsets if page.side == _LOW_SIDE else page.n_points - 1 - offsets
        side_indices = np.flatnonzero(
            (ranks < page.n_points // 2) == (page.side == _LOW_SIDE)
        )[:: page.side]
        depths = np.frombuffer(page.depths)
        times = np.frombuffer(page.times, np.int64)
        chunks.append(
            (ranks[side_indices], page.side * depths[side_indices], times[side_indices])
        )
    return tuple(
        map(np.concatenate, zip(*sorted(chunks, key=lambda chunk: chunk[0][0])))
    )
