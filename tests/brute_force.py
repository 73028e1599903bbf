"""Brute-force reference implementations of logic that SQL can't express. They share no code with the library."""

import json
import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearwatch.schema import FEATURES, SENSORS


def read(data_dir: str, name: str) -> pa.Table:
    """Read an input table from Parquet."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return read(data_dir, name).to_pylist()


def is_number(value: object) -> bool:
    """Return whether the value is a finite float."""
    return isinstance(value, float) and math.isfinite(value)


def group_sensor_series(
    telemetry: Sequence[dict],
) -> dict[tuple[int, str], list[tuple[datetime, float]]]:
    """Group telemetry into time series by machine and sensor, using the latest version of each reading."""
    latest = {
        (row["machine_id"], row["ts"]): row
        for row in sorted(telemetry, key=lambda row: row["seq"])
    }
    series = defaultdict(list)
    for machine_id, ts in sorted(key for key in latest if None not in key):
        for sensor in SENSORS:
            if is_number(latest[machine_id, ts][sensor]):
                series[machine_id, sensor].append((ts, latest[machine_id, ts][sensor]))
    return series


def smoothed(values: Sequence[float], window_size: int, offset: int = 0) -> list[float]:
    """Compute the recursive moving average with divisor ``min(window_size, index + offset)``."""
    averages = list(values[:1])
    for index in range(1, len(values)):
        averages.append(
            averages[-1]
            + (values[index] - averages[-1]) / min(window_size, index + offset)
        )
    return averages


def student_t_sf(t: float, dof: int) -> float:
    """Compute Student's t survival function P(T > t) by Simpson's rule over the angle atan(t / sqrt(dof))."""
    start_angle = math.atan(t / math.sqrt(dof))
    angles, step = np.linspace(
        start_angle,
        min(math.pi / 2, start_angle + 9 / math.sqrt(dof)),
        2001,
        retstep=True,
    )
    integrand = np.cos(angles) ** (dof - 1)
    integral = (
        step
        / 3
        * (
            integrand[0]
            + integrand[-1]
            + 4 * integrand[1::2].sum()
            + 2 * integrand[2:-1:2].sum()
        )
    )
    return (
        integral
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


@cache
def critical_value(size: int, alpha: float, sides: int) -> float:
    """Compute Rosner's generalized ESD critical value for a step that starts with ``size`` points."""
    low, high = 0.0, 16.0
    for _ in range(32):
        t = (low + high) / 2
        low, high = (
            (t, high)
            if student_t_sf(t, size - 2) > alpha / (sides * size)
            else (low, t)
        )
    return (size - 1) * t / math.sqrt((size - 2 + t * t) * size)


def esd_outliers(
    residuals: Sequence[float], alpha: float, max_outliers: int, direction: str = "both"
) -> set[int]:
    """Return the indices of the ESD outliers, recomputing the median and MAD from scratch at every step."""
    values = np.array(residuals)
    indices = np.arange(len(residuals))
    candidates, n_outliers = [], 0
    for step in range(1, max_outliers + 1):
        deviations = values - np.median(values)
        mad = np.median(np.abs(deviations))
        if mad < 1e-9:
            break
        distances = {"both": np.abs(deviations), "pos": deviations, "neg": -deviations}[
            direction
        ]
        extreme_index = int(np.argmax(distances))
        score = distances[extreme_index] / (1.4826 * mad)
        if score > 2 and score > critical_value(
            len(values), alpha, 2 if direction == "both" else 1
        ):
            n_outliers = step
        candidates.append(int(indices[extreme_index]))
        values = np.delete(values, extreme_index)
        indices = np.delete(indices, extreme_index)
    return set(candidates[:n_outliers])


def seasonal_outliers(
    points: Sequence[tuple[datetime, float]],
    alpha: float = 0.005,
    one_in: int = 10,
    direction: str = "both",
) -> list[tuple[datetime, float, float]]:
    """Return (timestamp, value, expected value) for each outlier against the hour-of-day medians."""
    if len(points) < 48:
        return []
    by_hour = defaultdict(list)
    for ts, value in points:
        by_hour[ts.hour].append(value)
    expected = {hour: statistics.median(values) for hour, values in by_hour.items()}
    indices = esd_outliers(
        [value - expected[ts.hour] for ts, value in points],
        alpha,
        len(points) // one_in,
        direction,
    )
    return [
        (*points[index], expected[points[index][0].hour]) for index in sorted(indices)
    ]


def fleet_outliers(
    telemetry: Sequence[dict], smoothing: int | None = None, **kwargs: object
) -> list[tuple]:
    """Return all outliers as sorted (machine, sensor, timestamp, value, expected value) tuples."""
    outliers = []
    for series_key, points in group_sensor_series(telemetry).items():
        timestamps, values = zip(*points)
        input_points = list(
            zip(timestamps, smoothed(values, smoothing) if smoothing else values)
        )
        outliers += [
            (*series_key, *outlier)
            for outlier in seasonal_outliers(input_points, **kwargs)
        ]
    return sorted(outliers)


def block_outliers(telemetry: Sequence[dict], block_hours: int) -> list[tuple]:
    """Detect outliers per time block. Rows are as in ``fleet_outliers``, with the block number after the timestamp."""
    blocks = defaultdict(list)
    for series_key, points in group_sensor_series(telemetry).items():
        for ts, value in points:
            blocks[
                series_key, (ts - points[0][0]) // timedelta(hours=block_hours)
            ].append((ts, value))
    return sorted(
        (*series_key, ts, block_no, value, expected)
        for (series_key, block_no), points in blocks.items()
        for ts, value, expected in seasonal_outliers(points)
    )


def in_order_readings_by_machine(telemetry: Sequence[dict]) -> dict[int, list[dict]]:
    """Group readings by machine in arrival order, dropping out-of-order and duplicate timestamps."""
    histories = defaultdict(list)
    for row in sorted(telemetry, key=lambda row: row["seq"]):
        if row["machine_id"] is not None and row["ts"] is not None:
            history = histories[row["machine_id"]]
            if not history or row["ts"] > history[-1]["ts"]:
                history.append(row)
    return histories


def moving_averages(
    telemetry: Sequence[dict], window_size: int = 24
) -> Iterator[tuple]:
    """Yield the machine, timestamp and four sensor moving averages after each accepted reading."""
    for machine_id, history in in_order_readings_by_machine(telemetry).items():
        counts = dict.fromkeys(SENSORS, 0)
        averages = dict.fromkeys(SENSORS)
        for row in history:
            for sensor in SENSORS:
                if is_number(row[sensor]):
                    counts[sensor] += 1
                    previous = (
                        row[sensor] if averages[sensor] is None else averages[sensor]
                    )
                    averages[sensor] = previous + (row[sensor] - previous) / min(
                        window_size, counts[sensor]
                    )
            yield machine_id, row["ts"], *averages.values()


def latest_outlier_flags(window: Sequence[dict]) -> tuple[bool, ...]:
    """Return, for each sensor, whether the last reading is an outlier within the window."""
    series = (
        [(row["ts"], row[sensor]) for row in window if is_number(row[sensor])]
        for sensor in SENSORS
    )
    return tuple(
        window[-1]["ts"] in [ts for ts, *_ in seasonal_outliers(points, 0.1, 20)]
        for points in series
    )


def parse_request_vectors(body: str | None) -> list[list[float]] | None:
    """Parse the feature vectors from a request body, or return None if it is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        vectors = json.loads(body, parse_int=float, parse_constant=reject_constant)[
            "data"
        ]
    except (TypeError, ValueError, KeyError):
        return None
    if not isinstance(vectors, list) or not vectors:
        return None
    is_valid = all(
        isinstance(vec, list) and len(vec) == 37 and all(map(is_number, vec))
        for vec in vectors
    )
    return vectors if is_valid else None


def expected_responses(
    requests: Sequence[dict],
    intercept: float,
    weights: Sequence[float],
    window_size: int,
) -> Iterator[tuple]:
    """Yield the expected scoring service responses, processing requests sequentially."""
    histories = defaultdict(list)
    for request_id, request in sorted(
        {request["request_id"]: request for request in requests}.items()
    ):
        key = (request_id, request["machine_id"], request["ts"])
        vectors = parse_request_vectors(request["body"])
        history = histories[request["machine_id"]]
        if (
            None in key
            or not vectors
            or len(vectors) > 1
            or (history and request["ts"] <= history[-1]["ts"])
        ):
            yield *key, "error", *[None] * 6
            continue
        history.append({"ts": request["ts"], **dict(zip(SENSORS, vectors[0][8:12]))})
        if len(history) < window_size:
            yield *key, "warmup", *[None] * 6
            continue
        flags = list(map(int, latest_outlier_flags(history[-window_size:])))
        margin = intercept + float(
            np.dot(weights, vectors[0][:16] + flags + vectors[0][20:])
        )
        yield *key, "scored", *flags, 1 / (1 + math.exp(-margin)), int(margin > 0)


def live_predictions(
    telemetry: Sequence[dict],
    events: Sequence[tuple],
    ages: dict[int, int | None],
    model: tuple,
) -> Iterator[tuple]:
    """Yield status, error flags and prediction at every third accepted reading. Events are (kind, machine, ts, code)."""
    counts, (version, intercept, weights) = Counter(events), model
    for machine_id, history in in_order_readings_by_machine(telemetry).items():
        last_flagged_ts = {}
        for end in range(3, len(history) + 1, 3):
            ts, features = history[end - 1]["ts"], {"age": ages.get(machine_id)}
            for sensor, size in product(SENSORS, (3, 12)):
                values = [
                    row[sensor]
                    for row in history[max(end - size, 0) : end]
                    if is_number(row[sensor])
                ]
                for name, aggregate in (
                    ("ma", statistics.fmean),
                    ("sd", statistics.stdev),
                ):
                    features[f"{sensor}_{name}_{size}"] = (
                        aggregate(values) if len(values) == size else None
                    )
            for kind, code in product("emf", range(1, 5)):
                name, recent = f"{kind}_{code}", history[max(end - 6, 0) : end]
                features[name] = (
                    1
                    if end == 3
                    else max(
                        counts[kind, machine_id, row["ts"], code] for row in recent
                    )
                )
                last_flagged_ts[name] = (
                    ts if features[name] == 1 else last_flagged_ts[name]
                )
                features[f"d{name}"] = (ts - last_flagged_ts[name]) // timedelta(
                    hours=1
                )
            flags = [features[f"e_{code}"] for code in range(1, 5)]
            if end < 336 or None in features.values():
                yield machine_id, ts, (
                    "warmup" if end < 336 else "incomplete"
                ), *flags, None, None, None
            else:
                margin = intercept + sum(
                    weight * features[name] for weight, name in zip(weights, FEATURES)
                )
                yield machine_id, ts, "scored", *flags, version, 1 / (
                    1 + math.exp(-margin)
                ), int(margin > 0)


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))


def log_loss(labels: np.ndarray, margins: np.ndarray) -> float:
    """Compute the mean negative log-likelihood."""
    return float(np.logaddexp(0, margins * (1 - 2 * labels)).mean())


def min_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """Approximate the minimum log loss of a logistic regression using Newton's method."""
    scale = np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    design = np.column_stack(
        [(features - features.mean(axis=0)) / scale, np.ones(len(labels))]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * (probs * (1 - probs))) @ design
        step = np.linalg.lstsq(hessian, design.T @ (labels - probs), rcond=1e-14)[0]
        weights = min(
            (weights + step / 2**k for k in range(12)),
            key=lambda w: log_loss(labels, design @ w),
        )
    return log_loss(labels, design @ weights)
