"""Joins that handle skewed keys."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wearwatch.sources.scratch import materialize, materialize_with_size_check


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns of hashable types. Unlike a random number, the result is deterministic across task retries."""
    escaped_names = [
        name.replace("`", "``")
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*(col(f"`{name}`") for name in escaped_names))


class Lookup:
    """A materialized lookup table with few rows per join key. Its size determines the join strategy."""

    def __init__(self, rows: DataFrame):
        self.table, self._is_small = materialize_with_size_check(rows)

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup, using a broadcast join if it is small and a salted join otherwise.

        ``how`` must be ``inner`` or one of the left join types.
        """
        if self._is_small:
            return rows.join(broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, how, counts)

    def drop_from(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join ``rows`` to the lookup. Rows outside its key ranges are never shuffled, regardless of its size."""
        if self._is_small:
            return self.join_to(rows, keys, "left_anti")
        may_match = self._within_ranges(keys).eqNullSafe(True)
        return self.join_to(rows.filter(may_match), keys, "left_anti").unionByName(
            rows.filter(~may_match)
        )

    def _within_ranges(self, keys: Sequence[str]) -> Column:
        # Collect the bounds as strings to avoid time zone conversion of timestamps.
        ranges_df = self.table.selectExpr(
            *map("array(string(min({0})), string(max({0})))".format, keys)
        )
        conditions = (
            col(key).between(
                *(lit(bound).cast(self.table.schema[key].dataType) for bound in bounds)
            )
            for key, bounds in zip(keys, ranges_df.first())
        )
        return reduce(and_, conditions)


class KeySet(Lookup):
    """A set of distinct keys, such as the machine IDs in a batch, used to filter other tables."""

    def __init__(self, rows: DataFrame, *keys: str):
        super().__init__(rows.select(*keys).dropna().distinct())

    def select_from(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to the key set.

        Key range filters are pushed down to the scan, and a small key set is broadcast to avoid shuffling ``rows``.
        """
        return self.join_to(
            rows.filter(self._is_in_range), self.table.columns, "left_semi"
        ).selectExpr(*rows.columns)

    @cached_property
    def _is_in_range(self) -> Column:
        return self._within_ranges(self.table.columns)


def attach(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` using a ``Lookup``. Handles skewed keys even without adaptive query execution."""
    return Lookup(lookup_df).join_to(rows, keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the skewed keys of ``rows`` to distribute them across partitions.

    A key is skewed if it has more rows than the average partition. There are fewer such keys than partitions, so
    they are broadcast. Unless ``counts`` provides a ``count`` per key, finding them takes an extra scan of ``rows``.
    """
    skewed_keys_df = broadcast(
        _find_skewed_keys(
            materialize(rows.groupBy(*keys).count()) if counts is None else counts, keys
        )
    )
    nullable_schema = rows.schema.toNullable()
    matches_skewed_key = xxhash64(
        *(col(key).cast(nullable_schema[key].dataType) for key in keys)
    ) == col("_key")
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys_df, matches_skewed_key, "left")
            .withColumn("_salt", salt)
            .drop("_key", "_n_salts")
        )

    salted_df = add_salt(rows, pmod(row_hash(rows), n_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with more rows than the average partition, including null keys.

    Each key gets four salts per partition's worth of rows.
    """
    rows_per_partition = (
        counts.agg(F.sum("count")).first()[0] or 0
    ) // shuffle_partitions(counts.sparkSession) + 1
    n_salts = ceil(4 * col("count") / rows_per_partition).alias("_n_salts")
    return counts.filter(col("count") > rows_per_partition).select(
        xxhash64(*keys).alias("_key"), n_salts
    )
