"""Field definitions and line validation rules for the CSV feeds that sites deliver.

Lines are split here rather than by Spark's CSV reader, which drops blank lines, doesn't expose line numbers and doesn't
report why a line is malformed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, split, transform, when

from wearwatch.functions.codes import event_code
from wearwatch.functions.columns import project, with_expressions
from wearwatch.functions.times import parse_time
from wearwatch.functions.values import parse_decimal, parse_digits, trim_ascii
from wearwatch.schema import EVENT_LOGS, READING_KEY, SENSORS


@dataclass(frozen=True)
class Field:
    """A feed column. Text that parses to null sets the line's status to ``fault``, unless it is listed in ``nulls``."""

    name: str
    parse: Callable[[Column], Column]
    fault: str = "bad_value"
    nulls: tuple[str, ...] = ()


_NUMERIC_NULL_VALUES = ("", "NaN")
_TIME_FIELD = Field("ts", parse_time, "bad_time")
_MACHINE_FIELD = Field("machine_id", partial(parse_digits, most=18), "bad_machine")

FEEDS = {
    "telemetry": (
        _TIME_FIELD,
        _MACHINE_FIELD,
        *(
            Field(sensor, parse_decimal, nulls=_NUMERIC_NULL_VALUES)
            for sensor in SENSORS
        ),
    ),
    "errors": (
        _TIME_FIELD,
        _MACHINE_FIELD,
        Field("error_id", partial(event_code, "e")),
    ),
    "maintenance": (
        _TIME_FIELD,
        _MACHINE_FIELD,
        Field("comp", partial(event_code, "m")),
    ),
    "failures": (
        _TIME_FIELD,
        _MACHINE_FIELD,
        Field("failure", partial(event_code, "f")),
    ),
    "machines": (
        _MACHINE_FIELD,
        Field("model", lambda text: when(text != "", text), nulls=("",)),
        Field(
            "age",
            lambda text: parse_digits(text, most=9).cast("int"),
            nulls=_NUMERIC_NULL_VALUES,
        ),
    ),
}
EVENT_FEEDS = {"errors": "e", "maintenance": "m", "failures": "f"}

_FIELDS = tuple(dict.fromkeys(field for fields in FEEDS.values() for field in fields))
_LINE_COLUMNS = ("line_id", "file_name", "line_no", "feed", "line_text")


def with_feed(
    lines_df: DataFrame, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``feed`` column by matching ``file_name`` against each feed's regular expression.

    By default the file name or a parent directory must start with the feed name, as in ``site7/telemetry_01.csv``.
    If zero or multiple feeds match, the column lists the matches and the file's lines get the status ``bad_feed``.
    """
    patterns = patterns or {feed: f"(^|/){feed}" for feed in FEEDS}
    feed_matches = (
        when(col("file_name").rlike(pattern), feed)
        for feed, pattern in patterns.items()
    )
    return lines_df.withColumn("feed", concat_ws(" or ", *feed_matches))


def parse_lines(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each line into a ``status`` and the fields of all feeds. Field values are only valid if ``loaded``."""
    split_df = lines_df.withColumn(
        "_fields", transform(split("line_text", ","), trim_ascii)
    )
    raw_fields_df = with_expressions(
        split_df, {f"_{field.name}": _field_text_expr(field) for field in _FIELDS}
    )
    typed_df = raw_fields_df.withColumns(
        {field.name: field.parse(col(f"_{field.name}")) for field in _FIELDS}
    )
    return project(
        typed_df,
        [*_LINE_COLUMNS, *passthrough_columns, *(field.name for field in _FIELDS)],
        {"status": _status_expr()},
    )


def loaded(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return one feed's valid lines as a typed table with ``line_id``. Categories are already parsed to codes."""
    columns = (field.name for field in FEEDS[feed])
    return parsed_df.filter(f"status = 'loaded' AND feed = '{feed}'").select(
        "line_id", *columns
    )


def loaded_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines of the three event feeds as a single event log."""
    kind_cases = " ".join(
        f"WHEN '{feed}' THEN '{kind}'" for feed, kind in EVENT_FEEDS.items()
    )
    category_columns = ", ".join(column for _, column in EVENT_LOGS.values())
    events_df = parsed_df.filter(f"status = 'loaded' AND feed IN {tuple(EVENT_FEEDS)}")
    return project(
        events_df,
        ["line_id", *READING_KEY],
        {
            "kind": f"CASE feed {kind_cases} END",
            "code": f"coalesce({category_columns})",
        },
    )


def input_tables(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Split the valid lines into the five input tables, keyed by name. An event's ``code`` is also its category."""
    tables = {
        "telemetry": loaded(parsed_df, "telemetry").withColumnRenamed("line_id", "seq")
    }
    for feed, kind in EVENT_FEEDS.items():
        name, category = EVENT_LOGS[kind]
        tables[name] = with_expressions(
            loaded(parsed_df, feed), {category: f"string({category})", "code": category}
        )
    return {**tables, "machines": loaded(parsed_df, "machines")}


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their source location, text and status."""
    return parsed_df.filter(col("status").startswith("bad_")).select(
        *_LINE_COLUMNS, "status"
    )


def _field_text_expr(field: Field) -> str:
    index_cases = " ".join(
        f"WHEN '{feed}' THEN {fields.index(field)}"
        for feed, fields in FEEDS.items()
        if field in fields
    )
    return f"get(_fields, CASE feed {index_cases} END)"


def _status_expr() -> str:
    expected_width = (
        "CASE feed "
        + " ".join(
            f"WHEN '{feed}' THEN {len(fields)}" for feed, fields in FEEDS.items()
        )
        + " END"
    )
    rules = [
        ("line_no = 1", "header"),
        ("_fields = array('')", "blank"),
        (f"{expected_width} IS NULL", "bad_feed"),
        (f"size(_fields) != {expected_width}", "bad_width"),
    ]
    for field in _FIELDS:
        presence_checks = [
            f"_{field.name} IS NOT NULL",
            *(f"_{field.name} != '{text}'" for text in field.nulls),
        ]
        rules.append(
            (" AND ".join([f"{field.name} IS NULL", *presence_checks]), field.fault)
        )
    return f"CASE {' '.join(f'WHEN {condition} THEN {status!r}' for condition, status in rules)} ELSE 'loaded' END"
