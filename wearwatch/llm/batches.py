"""Helpers for running Python UDFs over text in size-limited Arrow batches."""

import ctypes
import gc
import platform
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 3 MiB unless the session already sets a size.

    Spark's default 64 MB batches are held in memory by both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_text_udf(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = 2**20,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning a struct column with the given schema.

    ``func`` maps an array of texts to one column per field. It receives about ``slice_bytes`` of text per call, which
    bounds its working memory. Individual texts are never split.
    """
    use_small_batches(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _slice_by_bytes(texts.cast(pa.string()), slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it for a filter.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    tmp_col = f"_{uuid.uuid4().hex}"
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that evaluates ``factory(*args)`` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be plain values of bounded size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            _release_unused_memory()
            cache["built"] = factory(*cache["arguments"])
            _release_unused_memory()
        return cache["built"]

    return get_or_create


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = word_lists.offsets.to_numpy()
    if len(empty_indices):
        return words.filter(pc.not_equal(words, "")), offsets - np.searchsorted(
            empty_indices, offsets
        )
    return words, offsets


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def _release_unused_memory() -> None:
    """Return memory freed by earlier operators and model parsing to the OS. Reused workers would otherwise hold it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    _, slice_starts = np.unique(byte_offsets // slice_bytes, return_index=True)
    return (texts[start:end] for start, end in pairwise([*slice_starts, len(texts)]))
