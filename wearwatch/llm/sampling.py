"""Bounded-size sampling for model fitting. Samples depend only on row content, not on row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, row_number

from wearwatch.operators.joins import attach, row_hash
from wearwatch.sources.scratch import materialize


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows for each non-null label, selecting those with the lowest hashes.

    The cutoff is computed from the hashes alone, so only sampled rows are shuffled in full. An approximate count of
    each class is used to prefilter its hashes to about twice the sample size.
    """
    hashed = df.filter(col(label_col).isNotNull()).withColumn(
        "_draw", row_hash(df) / 2.0**64 + 0.5
    )
    hashes = materialize(hashed.select(label_col, "_draw"))
    approx_cutoffs = hashes.groupBy(label_col).agg(
        ((2 * size + 100) / approx_count_distinct("_draw")).alias("_rough")
    )
    candidates = (
        attach(hashes, approx_cutoffs, [label_col]).filter("_draw <= _rough").distinct()
    )
    ranked = candidates.withColumn(
        "_place", row_number().over(Window.partitionBy(label_col).orderBy("_draw"))
    )
    cutoffs = (
        ranked.filter(col("_place") <= size)
        .groupBy(label_col)
        .agg(F.max("_draw").alias("_cutoff"))
    )
    return materialize(
        attach(hashed, cutoffs, [label_col])
        .filter("_draw <= _cutoff")
        .select(*df.columns)
        .distinct()
    )
