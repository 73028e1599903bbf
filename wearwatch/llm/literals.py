"""Small tables embedded as literals in the query plan, for operators that must run without Python workers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_records(records: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs. Regardless of length, it is sent to the JVM in one call and parsed once."""
    struct = StructType.fromDDL(schema)
    return from_json(
        lit(json.dumps([dict(zip(struct.names, record)) for record in records])),
        ArrayType(struct),
    )


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literals, with one row per record."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_records(records, schema))
    )
