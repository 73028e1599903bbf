"""Partitioning of pairwise comparisons within arbitrarily large buckets into bounded-size tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest, least, struct, when

from wearwatch.operators.joins import attach


def into_tiles(members: DataFrame, bucket_cols: list[str], load: Column) -> DataFrame:
    """Replicate each member to every ``tile`` it belongs to, with an ``on_left`` flag for its side of the tile.

    ``node`` identifies a member within its bucket. ``active`` members must be compared with all others, and passive
    members only with active ones. Each group is hashed into blocks with a total ``load`` of about 1. A tile compares
    an active block on the left with a later block on the right, or with itself if there is no right side. Every
    required pair therefore appears in exactly one tile, and buckets with no active members produce no tiles.
    """
    conditions = {"_n_active": col("active"), "_n_passive": ~col("active")}
    bucket_sizes = members.groupBy(*bucket_cols).agg(
        *(
            ceil(F.sum(when(condition, load).otherwise(0))).alias(name)
            for name, condition in conditions.items()
        ),
        count("*").alias("_n_members"),
    )
    with_sizes = attach(
        members, bucket_sizes.filter("_n_active > 0 AND _n_members > 1"), bucket_cols
    )
    block_expr = "IF(active, pmod(xxhash64(node), _n_active), _n_active + pmod(xxhash64(node), _n_passive))"
    other_blocks_expr = (
        "explode(sequence(0, _n_active - 1 + IF(active, _n_passive, 0)))"
    )
    replicated = with_sizes.withColumns(
        {"_block": expr(block_expr), "_other": expr(other_blocks_expr)}
    )
    tile = struct(
        *bucket_cols,
        least("_block", "_other").alias("left"),
        greatest("_block", "_other").alias("right"),
    )
    passthrough_cols = [name for name in members.columns if name not in bucket_cols]
    return replicated.select(
        tile.alias("tile"), expr("_block <= _other").alias("on_left"), *passthrough_cols
    )
