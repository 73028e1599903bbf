"""Synthetic test data for a small fleet, with a learnable failure signal and edge-case rows in every table.

Machine 1 is a high-frequency test rig, and machines 2 to 9 report hourly for 38 days. Their sensor i drifts for two
days before component i fails. Machine 10 has a constant and an all-NaN sensor, and machines 11 and 12 have few readings.
"""

import json
from datetime import datetime

import numpy as np

from tests.support import hour
from wearwatch.schema import FEATURES, SENSORS

NAN, INF = float("nan"), float("inf")
LEVELS = np.array([170.0, 450.0, 100.0, 40.0])
NOISE = np.array([6.0, 20.0, 4.0, 2.0])
WEIGHTS = [
    0.4 if name == "volt_ma_12" else 0.7 if name.startswith("e_") else 1e-4
    for name in FEATURES
]
INTERCEPT = -72.0

_HOURS = 38 * 24
# (machine ID, component code, hour offset). One entry is a deliberate duplicate.
_RIG_FAILURES = [(1, 1, 255), (1, 1, 330), (1, 2, 400), (1, 2, 400), (1, 3, 480)]


def generate_small_fleet_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = np.random.default_rng(7)
    failures = [
        (machine_id, code, int(failure_hour))
        for machine_id in range(2, 10)
        for code in range(1, 5)
        for failure_hour in (rng.integers(60, 300), rng.integers(720, 900))
    ]
    return {
        "telemetry": _generate_telemetry(rng, failures + _RIG_FAILURES),
        **_generate_event_logs(rng, failures),
        "machines": [
            (machine_id, f"m{machine_id % 3}", machine_id) for machine_id in range(1, 9)
        ]
        + [(9, None, 4), (10, " M1", None), (11, "m2", 1), (40, "m0", 2)],
        "delivery_lines": _generate_delivery_lines(),
        "score_requests": generate_request_rows(rng),
        "golden_set": _generate_golden_set(rng),
        "feature_lines": _generate_feature_lines(),
        **_generate_model_tables(),
    }


def generate_sensor_values(rng: np.random.Generator, offsets: np.ndarray) -> np.ndarray:
    """Generate four sensor values per offset with daily seasonality, noise and rare spikes, rounded to create ties."""
    cycle = np.sin(offsets / 24 * 2 * np.pi)[:, None]
    spikes = rng.choice([0, 9, -9], (len(offsets), 4), p=[0.99, 0.006, 0.004])
    return (
        LEVELS + NOISE * (0.5 * cycle + rng.normal(size=(len(offsets), 4)) + spikes)
    ).round(2)


def body(*vectors: list) -> str:
    """Serialize feature vectors as a JSON request body."""
    return json.dumps({"data": list(vectors)})


def generate_request_rows(
    rng: np.random.Generator, num_requests: int = 350
) -> list[tuple]:
    """Generate hourly requests for machine 2 and a few for machine 3, including invalid, late and duplicate ones."""
    vectors = [
        [1.0] * 8 + values + [0.0] * 25
        for values in generate_sensor_values(rng, np.arange(num_requests)).tolist()
    ]
    vectors[-3][8], vectors[-2][9] = 260.0, 150.0
    requests = [
        (2, hour(offset), body(vector)) for offset, vector in enumerate(vectors)
    ]
    requests[20:20] = [
        (3, hour(offset * 7), body(vector))
        for offset, vector in enumerate(vectors[:30])
    ]
    # Deliberate edge cases: malformed payloads, out-of-order timestamps and null keys.
    requests[60:60] = [
        (2, hour(900), payload)
        for payload in (
            None,
            "",
            '{"data": [[1, 2',
            body(vectors[0][1:]),
            body([NAN] * 37),
            body(),
            body(*vectors[:3]),
        )
    ] + [
        (2, hour(1), body(vectors[0])),
        (None, hour(1), body(vectors[0])),
        (2, None, body(vectors[0])),
    ]
    rows = [(10 * index, *request) for index, request in enumerate(requests)]
    return rows + rows[58:63]


def _generate_telemetry(
    rng: np.random.Generator, failures: list[tuple[int, int, int]]
) -> list[tuple]:
    offsets_by_machine = {
        1: 250 + np.arange(1500) / 6,
        10: np.arange(100.0),
        11: np.arange(8.0),
        12: np.arange(2.0),
    }
    offsets_by_machine |= {
        machine_id: np.delete(np.arange(_HOURS * 1.0), slice(400, 400 + machine_id))
        for machine_id in range(2, 10)
    }
    readings = []
    for machine_id, offsets in offsets_by_machine.items():
        values = generate_sensor_values(rng, offsets)
        for code, failure_hour in [
            (code, failure_hour)
            for failed_id, code, failure_hour in failures
            if failed_id == machine_id
        ]:
            values[
                (offsets > failure_hour - 52) & (offsets <= failure_hour), code - 1
            ] += (2.5 * NOISE[code - 1])
        values[rng.random(values.shape) < 0.004] = NAN
        if machine_id == 1:
            values[500:1100, 2] = NAN
        if machine_id == 10:
            values[:, 0], values[:, 1] = 170.1, NAN
        readings += [
            (hour(offset), machine_id, *row)
            for offset, row in zip(offsets.tolist(), values.tolist())
        ]
    readings.sort()
    readings[3000:3000] = [
        (hour(30), 2, None, INF, -INF, 41.0),
        (hour(30.0001), 3, 171.0, 450.0, 100.0, 40.0),
        (hour(260), 1, 169.0, None, 101.0, 39.0),
        (None, 2, 170.0, 450.0, 100.0, 40.0),
        (None, 77, 170.0, 450.0, 100.0, 40.0),
        (hour(0.25), None, 170.0, 450.0, 100.0, 40.0),
        (datetime(1969, 12, 31, 23, 30), 11, 170.0, 450.0, 100.0, 40.0),
    ]
    rows = [(3 * index, *reading) for index, reading in enumerate(readings)]
    return rows + rows[2990:3010]


def _generate_event_logs(
    rng: np.random.Generator, failures: list[tuple[int, int, int]]
) -> dict[str, list[tuple]]:
    def generate_random_events(count: int, categories: list) -> list[tuple]:
        samples = zip(
            rng.integers(0, _HOURS, count),
            rng.integers(1, 14, count),
            rng.permutation(count),
        )
        return [
            (hour(int(offset)), int(machine_id), categories[index % len(categories)])
            for offset, machine_id, index in samples
        ]

    edge_case_categories = [
        "comp12",
        "Comp3",
        "comp4 ",
        "comp5",
        "comp0",
        "comp３",
        "",
        None,
        "volt",
    ]
    edge_case_events = [
        (None, 2, "comp1"),
        (hour(5), None, "comp1"),
        (hour(100.5), 2, "comp1"),
        (hour(-900), 3, "comp2"),
    ]
    rig_events = [
        (hour(offset), machine_id, f"comp{code}")
        for machine_id, code, offset in _RIG_FAILURES
    ]
    failure_events = [
        (hour(offset), machine_id, f"comp{code}")
        for machine_id, code, offset in failures
    ]
    return {
        "error_log": generate_random_events(
            150, [*SENSORS, "error2", "error5", "Volt", None]
        )
        + edge_case_events
        + rig_events,
        "maintenance": generate_random_events(
            60, ["comp1", "comp2", "comp3", "comp4", *edge_case_categories]
        )
        + failure_events[::2]
        + failure_events[:3]
        + edge_case_events,
        "failures": failure_events
        + generate_random_events(len(edge_case_categories), edge_case_categories)
        + edge_case_events
        + rig_events,
    }


def _generate_delivery_lines() -> list[tuple]:
    # Several of these lines are deliberately corrupt.
    files = {
        "telemetry": [
            "\ufeffdatetime,machineID,volt,rotate,pressure,vibration\r",
            "9/19/2015 6:00:00 AM,2,300,450,100,40",
            "09/19/2015 06:00:00 AM , 2 , 1.75e2 ,,NaN,-.5\r",
            "9/19/2015 6:30:00 AM,3,171,451,101,41",
            "10/4/2015 2:35:00 AM,1,400,451,101,41",
            "2015-11-01 00:00:00,50,171,451,101,41",
            " \t",
            "9/31/2015 6:00:00 AM,2,1,2,3,4",
            "9/19/2015 7:00:00 AM,M-2,1,2,3,4",
            "9/19/2015 7:00:00 AM,2,n/a,2,3,4",
            "9/19/2015 7:00:00 AM,2,1,2,3",
        ],
        "errors": [
            "datetime,machineID,errorID",
            *["2015-09-20 10:00:00,4,rotate"] * 2,
            "2015-09-20 11:00:00,4,Volt",
        ],
        "maintenance": [
            "datetime,machineID,comp",
            "9/21/2015 12:00:00 AM,4,comp7",
            "9/21/2015 12:00:00 PM,4, comp2 ",
        ],
        "failures": [
            "datetime,machineID,failure",
            "10/10/2015 1:00:00 PM,5,comp1",
            "10/10/2015 13:00:00 PM,5,comp1",
        ],
        "machines": [
            "machineID,model,age",
            "6,new,1",
            "6,,NaN",
            "10,m1,12",
            "60,m9,",
            "7,m1,1.5",
        ],
        "notes": ["remark", "nothing to report"],
    }
    lines = [
        (f"{feed}.csv", feed, line_no, text)
        for feed in files
        for line_no, text in enumerate(files[feed], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def _generate_golden_set(rng: np.random.Generator) -> list[tuple]:
    labels = (rng.random(400) < 0.3).astype(int)
    vectors = rng.normal(size=(400, len(FEATURES))).round(1)
    vectors[:, 8] = (172 + 12 * labels + 5 * vectors[:, 8]).round()
    examples = list(zip(vectors.tolist(), labels.tolist()))
    base_vector = examples[0][0]
    examples += [
        (base_vector, 0),
        (base_vector, 1),
        (base_vector, None),
        (base_vector, 2),
        (None, 1),
        (base_vector[1:], 0),
    ]
    examples += [
        ([invalid_value, *base_vector[1:]], 1) for invalid_value in (None, NAN, INF)
    ]
    return [(example_id, *example) for example_id, example in enumerate(examples)]


def _generate_feature_lines() -> list[tuple]:
    valid_line = ",".join(["1"] * 38)
    short_line = ",".join(["1"] * 37)
    files = {
        "good.csv": ["", valid_line, valid_line + "\r", short_line, valid_line],
        "no_label.csv": [short_line, short_line],
        "blank.csv": ["", " \r"],
    }
    lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_model_tables() -> dict[str, list[tuple]]:
    searches = [
        (1, 0, [(NAN, 0.99), (0.8, 0.7), (0.9, 0.80), (0.9, 0.95)]),
        (2, 100, [(0.7, 0.80), (None, 0.99)]),
        (3, 200, [(None, 0.9), (INF, 0.9)]),
        (4, 300, [(0.6, NAN)]),
        (5, 500, [(0.9, 0.85)]),
        (6, 700, [(0.9, 0.86)]),
        (7, 710, [(0.9, 0.86)]),
        (8, 720, [(0.9, 0.70)]),
        (9, 720, [(0.9, 0.91)]),
    ]
    runs = [
        (
            100 * search_id + candidate_no,
            search_id,
            candidate_no,
            "logistic",
            hour(finished_hour),
            *metrics,
        )
        for search_id, finished_hour, candidates in searches
        for candidate_no, metrics in enumerate(candidates, start=1)
    ]
    registry = [
        (1, hour(0), None, -2.5, [0.0] * 37),
        (
            2,
            hour(50),
            103,
            -60.0,
            [0.34 if name == "volt_ma_12" else 0.0 for name in FEATURES],
        ),
        (3, hour(400), 999, -1.0, [0.1] * 35),
        (5, hour(600), 201, INTERCEPT, WEIGHTS),
        (6, hour(600), 501, NAN, WEIGHTS),
    ]
    return {"model_runs": runs, "model_registry": registry}
