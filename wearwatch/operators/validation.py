"""Data quality checks for join keys, feature blocks and feature files."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, replace, when

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.functions.values import trim_ascii
from wearwatch.schema import EVENT_LOGS, FEATURES, MACHINE_KEY, READING_KEY

KEYED_TABLES = ("telemetry", "maintenance", "failures", "machines")


class DataCheckError(ValueError):
    """Raised when data violates a constraint that downstream steps depend on."""


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_rows``. Keys containing a null never match in a join, so they are skipped."""
    return _rows_per_key(rows, keys).filter("n_rows > 1")


def count_readings(telemetry: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_readings`` for each duplicate (machine, timestamp) key.

    Each machine's unique keys are aggregated into one row with a null timestamp. A single pass over the keys thus
    yields the duplicates, along with the row count and distinct reading count of every series.
    """
    key_counts = with_expressions(
        _rows_per_key(telemetry, READING_KEY), {"ts": "IF(n_rows > 1, ts, NULL)"}
    )
    return summarise(
        key_counts, READING_KEY, {"n_rows": "sum(n_rows)", "n_readings": "count(*)"}
    )


def require_unique(rows: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``DataCheckError`` on duplicate keys, which would cause fan-out in a many-to-one join."""
    examples = repeated_keys(rows, keys).take(5)
    if examples:
        raise DataCheckError(
            f"{table_name} repeats keys, for example {[row.asDict() for row in examples]}"
        )


def find_duplicate_join_keys(
    reading_counts: DataFrame, events: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return the duplicate keys of all ``KEYED_TABLES``. Columns that are not part of a table's key are null."""
    logs = events.filter("kind != 'e'").replace(
        {kind: table for kind, (table, _) in EVENT_LOGS.items()}, subset="kind"
    )
    duplicate_dfs = [
        repeated_keys(
            logs.withColumnRenamed("kind", "table_name"),
            ["table_name", *READING_KEY, "code"],
        ),
        reading_counts.filter("ts IS NOT NULL")
        .drop("n_readings")
        .withColumn("table_name", lit("telemetry")),
        repeated_keys(machines, MACHINE_KEY).withColumn("table_name", lit("machines")),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        duplicate_dfs,
    )


def count_kept_readings(reading_counts: DataFrame, stride: int) -> int:
    """Return the expected row count after sampling every ``stride``-th reading of each machine."""
    sample_counts = summarise(
        reading_counts, MACHINE_KEY, {"n_kept": f"sum(n_readings) div {stride}"}
    )
    return sample_counts.selectExpr("coalesce(sum(n_kept), 0)").first()[0]


def require_aligned_blocks(
    block_columns: Mapping[str, Sequence[str]], row_counts: Mapping[str, int]
) -> None:
    """Validate that feature blocks can be concatenated column-wise: unique column names and equal row counts."""
    name_counts = Counter(
        name for columns in block_columns.values() for name in columns
    )
    if duplicate_cols := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise DataCheckError(f"feature blocks share the columns {duplicate_cols}")
    if len(set(row_counts.values())) > 1:
        raise DataCheckError(f"feature blocks differ in length: {dict(row_counts)}")


def feature_file_report(lines: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """Report whether each file's header has ``n_features`` columns plus the label, and how many records do not.

    Blank lines are ignored. The header is the non-blank line with the lowest ``line_id``.
    """
    text = col("line_text")
    comma_count = when(
        trim_ascii(text) != "",
        octet_length(text) - octet_length(replace(text, lit(","))),
    )
    agg_exprs = {
        "feature_columns": "min_by(commas, line_id) FILTER (WHERE commas IS NOT NULL)",
        "n_lines": "count(commas)",
        "bad_lines": f"count_if(commas != {n_features})",
    }
    report_exprs = {
        "passed": f"feature_columns <=> {n_features}",
        "n_records": "greatest(n_lines - 1, 0)",
        "bad_records": f"bad_lines - IF(feature_columns != {n_features}, 1, 0)",
    }
    file_stats = summarise(
        lines.withColumn("commas", comma_count), ["file_name"], agg_exprs
    )
    return project(file_stats, ["file_name", "feature_columns"], report_exprs)


def _rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarise(rows.dropna(subset=list(keys)), keys, {"n_rows": "count(*)"})
