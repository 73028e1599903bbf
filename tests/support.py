"""Test helpers for building small tables, running the jobs' reference SQL and comparing results."""

import io
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators.series import MAX_SERIES_ROWS
from wearwatch.schema import TABLES
from wearwatch.sources import scratch
from wearwatch.sources.tables import create_small_dataframe

START = datetime(2015, 9, 18)
# This zone has a DST gap from 02:00 to 03:00 on 4 October 2015, in the middle of the test data.
TIME_ZONE = "Australia/Sydney"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def session_with_limit(spark: SparkSession, max_series_rows: int) -> SparkSession:
    """Create a new session that splits any series with more than ``max_series_rows`` rows."""
    session = spark.newSession()
    session.conf.set(MAX_SERIES_ROWS, max_series_rows)
    return session


def run_jobs_concurrently(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future[pa.Table]]:
    """Collect small jobs concurrently as Arrow tables. A failed job raises when its ``result()`` is called."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job().toArrow(), job)
            for name, job in jobs.items()
        }


def count_shuffles(job: Callable[[], DataFrame], *columns: str) -> int:
    """Count the shuffles that include all given columns, across the plans of a job's result and scratch tables."""
    with patch.object(scratch, "_write", wraps=scratch._write) as write_spy:
        result_df = job()
    with redirect_stdout(io.StringIO()) as plans:
        for df in (result_df, *(call.args[0] for call in write_spy.call_args_list)):
            df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans.getvalue())
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", names)) for names in exchange_inputs
    )


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START``."""
    return START + timedelta(hours=offset)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    fields = dict(field.split() for field in TABLES[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return create_small_dataframe(spark, rows, TABLES[name])


def add_parquet_file(
    folder: Path | str, name: str, rows: pa.Table | Iterable[Sequence]
) -> None:
    """Add a Parquet file to an input table."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_fleet(folder: Path, **tables: pa.Table | Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        add_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as sorted tuples, with nulls last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    names = list(columns) or table.column_names
    return [
        tuple(row.values())
        for row in _sort_table(table.select(names), names).to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    actual, expected = _sort_table(actual, sort_columns), _sort_table(
        expected, sort_columns
    )
    for name in sort_columns:
        left, right = actual[name], expected[name]
        if name in float_columns:
            assert left.is_null().equals(right.is_null()), f"the nulls in {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left.equals(right):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist()))
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.take([mismatch_index]).to_pylist()} != {expected.take([mismatch_index]).to_pylist()}"
            )


def _sort_table(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in columns])
