"""Duplicate candidate detection using two Bloom filters, for hashes seen at least once and at least twice.

Both are split-block filters: a hash maps to one 64-bit word and sets one bit in each 16-bit lane. Each task builds its
own pair of filters. Pairs can be merged in any order, since a bit was seen twice if either side saw it twice or both
saw it once. The filters grow with the table and are merged page by page, so neither a task nor the driver has to hold
an entire filter.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearwatch.functions.columns import with_expressions
from wearwatch.operators.joins import salted_join, shuffle_partitions
from wearwatch.sources.scratch import get_max_broadcast_bytes, materialize

# Rows are joined to the filter by page. A section is a group of pages shuffled together to one merge task.
_PAGE_WORDS = 128
_MAX_SECTION_PAGES = 2**14
_PAGE_BYTES_IN_MEMORY = 8 * _PAGE_WORDS + 128
# Each task flushes its partial filters after this many rows to bound memory usage.
_ROWS_PER_BATCH = 2**21

_ENTRY_DTYPE = np.dtype([("word", "<u4"), ("once", "<i8"), ("twice", "<i8")])


def find_duplicate_candidates(
    df: DataFrame, column: str, bits_per_row: int = 16
) -> DataFrame:
    """Return all rows with a duplicate value in ``column``, plus some false positives.

    The false positive rate is about 0.5% at 16 bits per row. ``df`` is scanned several times, so it should be
    materialized. If the seen-twice filter is small enough to broadcast, input rows are not shuffled. Otherwise they are
    joined to the filter pages with a salted join to handle skew.
    """
    spark = df.sparkSession
    n_pages = df.count() * bits_per_row // (64 * _PAGE_WORDS) + 1
    lane_bit_template = (
        f"shiftleft(1L, {{0}} * 16 + (shiftright(hash({column}), {{0}} * 4) & 15))"
    )
    probe_exprs = {
        "_word": f"pmod(xxhash64({column}), {n_pages * _PAGE_WORDS}L)",
        "_page": f"_word div {_PAGE_WORDS}",
        "_bits": " | ".join(map(lane_bit_template.format, range(4))),
    }
    probes = with_expressions(df, probe_exprs)
    pages = materialize(_build_duplicate_filter(probes, n_pages))
    if n_pages * _PAGE_BYTES_IN_MEMORY <= get_max_broadcast_bytes(spark):
        joined = probes.join(broadcast(pages), "_page")
    else:
        joined = salted_join(probes, pages, ["_page"])
    return joined.filter(
        f"(_twice[int(_word % {_PAGE_WORDS})] & _bits) = _bits"
    ).select(*df.columns)


def _build_duplicate_filter(probes: DataFrame, n_pages: int) -> DataFrame:
    """Build the seen-twice filter and return its non-empty pages."""
    section_words = _PAGE_WORDS * min(
        n_pages // (4 * shuffle_partitions(probes.sparkSession)) + 1, _MAX_SECTION_PAGES
    )
    build, merge = (
        partial(func, section_words=section_words)
        for func in (_build_partial_filters, _merge_filters)
    )
    partial_filters = probes.select("_word", "_bits").mapInArrow(
        build, "section bigint, entries binary"
    )
    sorted_filters = partial_filters.repartition("section").sortWithinPartitions(
        "section"
    )
    return sorted_filters.mapInArrow(merge, "_page bigint, _twice array<bigint>")


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], section_words: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= _ROWS_PER_BATCH:
            yield _build_sparse_filters(pa.Table.from_batches(buffer), section_words)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_sparse_filters(pa.Table.from_batches(buffer), section_words)


def _build_sparse_filters(probes: pa.Table, section_words: int) -> pa.RecordBatch:
    """Build both filters for ``probes``, one row per section. Most words are zero, so only non-zero ones are stored."""
    words, bits = (column.to_numpy() for column in probes.sort_by("_word").columns)
    unique_words, starts = np.unique(words, return_index=True)
    # Compute the inclusive prefix OR over each word's rows, doubling the stride at every step.
    prefix_or, stride = bits.copy(), 1
    while (same_word := words[stride:] == words[:-stride]).any():
        prefix_or[stride:] |= prefix_or[:-stride] * same_word
        stride *= 2
    previous_bits = np.roll(prefix_or, 1)
    previous_bits[starts] = 0
    entries = np.empty(len(unique_words), _ENTRY_DTYPE)
    entries["word"] = unique_words % section_words
    entries["once"] = np.bitwise_or.reduceat(bits, starts)
    entries["twice"] = np.bitwise_or.reduceat(bits & previous_bits, starts)
    sections, section_starts = np.unique(
        unique_words // section_words, return_index=True
    )
    packed = [
        entries[start:end].tobytes()
        for start, end in pairwise([*section_starts, len(unique_words)])
    ]
    return pa.record_batch(
        {"section": sections, "entries": pa.array(packed, pa.binary())}
    )


def _merge_filters(
    batches: Iterator[pa.RecordBatch], section_words: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for section, section_rows in groupby(rows, itemgetter("section")):
        seen_once, seen_twice = np.zeros((2, section_words), np.int64)
        for row in section_rows:
            entries = np.frombuffer(row["entries"], _ENTRY_DTYPE)
            seen_twice[entries["word"]] |= entries["twice"] | (
                entries["once"] & seen_once[entries["word"]]
            )
            seen_once[entries["word"]] |= entries["once"]
        pages = seen_twice.reshape(-1, _PAGE_WORDS)
        non_empty = np.flatnonzero(pages.any(axis=1))
        page_words = pa.ListArray.from_arrays(
            np.arange(len(non_empty) + 1) * _PAGE_WORDS, pages[non_empty].ravel()
        )
        yield pa.record_batch(
            {"_page": section * len(pages) + non_empty, "_twice": page_words}
        )
