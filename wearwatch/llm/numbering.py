"""Gapless numbers within groups of any size, with SQL functions only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from wearwatch.operators.joins import row_hash, shuffle_partitions
from wearwatch.sources.scratch import materialize_lookup


def number_rows_by_group(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each non-null group from 0, in the order of a hash of their content.

    A group is cut into blocks by the leading bits of that hash. Blocks are numbered side by side and only their sizes
    are added up in order, so a group with most of the rows is spread over all tasks. The numbers don't depend on how
    the input is partitioned. ``rows`` are read twice.
    """
    bits = shuffle_partitions(rows.sparkSession).bit_length() + 1
    blocks = rows.withColumn("_hash", row_hash(rows)).withColumn(
        "_block", shiftright("_hash", 64 - bits)
    )
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_block")) - col(
        "count"
    )
    starts = materialize_lookup(
        blocks.groupBy(group, "_block")
        .count()
        .select(group, "_block", before.alias("_before"))
    )
    place = row_number().over(Window.partitionBy(group, "_block").orderBy("_hash")) - 1
    numbered = blocks.join(starts, [group, "_block"]).withColumn(
        name, col("_before") + place
    )
    return numbered.drop("_hash", "_block", "_before")
