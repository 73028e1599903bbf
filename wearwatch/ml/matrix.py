"""Build feature matrices and labelled examples from the training table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearwatch.functions.columns import project
from wearwatch.functions.values import is_finite_vector
from wearwatch.schema import FEATURES, LABELS, READING_KEY

# Below this many rows per task, scheduling overhead dominates the solver's run time.
_ROWS_PER_TASK = 30_000
# Each fit caches its own copy of the data, at about 350 bytes per row. Rows that exceed memory are reread every pass.
_CACHED_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split with exclusive time cut-offs. The gap prevents label leakage from the test period."""

    train_before: str = "2015-10-01"
    test_after: str = "2015-10-15"


@dataclass(frozen=True)
class Examples:
    """A DataFrame with a ``features`` vector column, plus its label column name and class counts."""

    table: DataFrame
    label: str
    n_rows: int
    positives: int

    @property
    def rows(self) -> DataFrame:
        """The rows, coalesced to limit task scheduling overhead in each solver iteration."""
        return self.table.coalesce(self.n_rows // _ROWS_PER_TASK + 1)

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits that can cache these rows in memory; at least one."""
        cores = self.table.sparkSession.sparkContext.defaultParallelism
        return max(cores * _CACHED_ROWS_PER_CORE // max(self.n_rows, 1), 1)

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit and evaluate a classifier."""
        return 0 < self.positives < self.n_rows


def union_examples(parts: Sequence[Examples]) -> Examples:
    """Union several sets of examples and sum their counts."""
    df = reduce(DataFrame.union, (part.table for part in parts))
    return Examples(
        df,
        parts[0].label,
        sum(part.n_rows for part in parts),
        sum(part.positives for part in parts),
    )


def examples_by_label(df: DataFrame, *labels: str) -> list[Examples]:
    """Return one ``Examples`` per label column, computing all class counts in a single pass."""
    n_rows, *positive_counts = df.selectExpr(
        "count(*)", *(f"count_if({label} = 1)" for label in labels)
    ).first()
    return [
        Examples(df, label, n_rows, count)
        for label, count in zip(labels, positive_counts)
    ]


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any missing feature."""
    return df.dropna(subset=FEATURES)


def to_matrix(df: DataFrame, split: TimeSplit = TimeSplit()) -> DataFrame:
    """Select the key, ``split``, features as doubles and labels for complete rows in the train and test periods."""
    split_expr = (
        f"CASE WHEN ts < TIMESTAMP_NTZ '{split.train_before}' THEN 'train' "
        f"WHEN ts > TIMESTAMP_NTZ '{split.test_after}' THEN 'test' END"
    )
    exprs = {
        "split": split_expr,
        **{name: f"double({name})" for name in FEATURES},
        **{name: name for name in LABELS},
    }
    return project(complete_rows(df), READING_KEY, exprs).filter("split IS NOT NULL")


def golden_examples(golden_set: DataFrame) -> DataFrame:
    """Keep examples with a complete, finite vector and a 0/1 label, and expand their features into named columns."""
    valid = golden_set.filter(
        is_finite_vector(col("features"), len(FEATURES)) & col("y_1").isin(0, 1)
    )
    return project(valid, ["example_id", "y_1"], feature_column_exprs("features"))


def feature_column_exprs(array_col: str) -> dict[str, str]:
    """Return SQL expressions that expand a feature array into named columns."""
    return {name: f"{array_col}[{index}]" for index, name in enumerate(FEATURES)}


def build_assembler() -> VectorAssembler:
    """Create the stage that assembles the feature columns into the ``features`` vector column."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def to_vectors(df: DataFrame) -> DataFrame:
    """Replace the feature columns with a single vector column."""
    return build_assembler().transform(df).drop(*FEATURES)
