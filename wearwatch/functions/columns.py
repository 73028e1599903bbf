"""Helpers for defining multiple columns from a mapping of names to SQL expressions.

Wide plans use SQL strings because every ``Column`` operator is a call into the JVM, and the thousands of calls needed
for a feature table take seconds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(
    df: DataFrame, keep_cols: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols``, followed by the named expressions."""
    return df.selectExpr(
        *keep_cols, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def with_expressions(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions. These columns come last in the result."""
    replaced_cols = [name for name in df.columns if name in exprs]
    return project(
        df, [f"* EXCEPT ({', '.join(replaced_cols)})" if replaced_cols else "*"], exprs
    )


def summarise(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
