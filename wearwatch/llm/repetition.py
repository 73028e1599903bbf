"""Within-document repetition detection using a word-level suffix array.

Suffixes with a common prefix are adjacent in sorted order. A run of adjacent suffixes whose longest common prefixes
(LCP) reach a given length is an LCP interval, and contains all occurrences of one repeated passage. The deepest
interval containing a suffix gives the longest repeat starting at that word, and the union of those spans covers all
repeated text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearwatch.llm.batches import (
    apply_text_udf,
    split_words,
    segment_sums,
    with_struct_fields,
)

_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "longest_repeat bigint, covered_fraction double, repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition check. Lengths are in words, and a value equal to its threshold passes.

    The base rules require ``min_words`` and cap the percentage of words in repeated n-grams of length ``window``. The
    passage rules cap the fraction of characters covered by repeats of at least ``min_passage`` words, and the length
    of the longest repeat.
    """

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_passage: int = 8
    max_covered_fraction: float = 0.3
    max_repeat: int = 200


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics computed over each full text, along with the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace and compared exactly. Repeats may overlap and include their first occurrence.
    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words in repeated n-grams), ``longest_repeat``, ``covered_fraction`` and
    ``repeat_spans`` (covered words as zero-based, half-open ranges).

    Null or empty texts get zero metrics and fail the base rules. Every row, including duplicates, is evaluated
    independently without a shuffle. Existing columns are preserved unless an added column has the same name.
    """
    with_metrics = with_struct_fields(
        docs,
        apply_text_udf(
            docs.sparkSession, text_col, partial(_measure, rules=rules), _METRICS_SCHEMA
        ),
    )
    exceeds_window_limit = 100 * col("n_repeat_words") > rules.max_window_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | exceeds_window_limit
    passages_ok = (col("covered_fraction") <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_repeat
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & passages_ok}
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each suffix's common prefix length with the next.

    Uses prefix doubling, sorting only the suffixes that are still tied at each step. The LCP values are then computed
    bit by bit from the ranks saved at each step.
    """
    size = len(symbols)
    order = tied = np.arange(size)
    order, keys = order.copy(), symbols
    # A rank is the 1-based start position of a group of equal prefixes. The empty suffix has rank 0.
    rank = np.zeros(size + 1, np.int32)
    ranks_by_level = []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank = rank.copy()
        rank[order[tied]] = (
            np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0)) + 1
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        starts = order[tied]
        keys = (
            rank[starts] * np.int64(size + 1) + rank[starts + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank)
    lcp = np.zeros(max(size - 1, 0), np.int64)
    matching_pairs = np.flatnonzero(symbols[order[:-1]] == symbols[order[1:]])
    left = order[matching_pairs]
    right = order[matching_pairs + 1]
    match_lengths = lcp[matching_pairs]
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        match_lengths += (
            rank[left + match_lengths] == rank[right + match_lengths]
        ) * 2**level
    lcp[matching_pairs] = match_lengths
    return order, lcp


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    order, lcp = suffix_array(symbols)
    padded = np.pad(lcp, 1)
    lengths = np.zeros(len(symbols), np.int64)
    lengths[order] = np.maximum(padded[:-1], padded[1:])[: len(order)]
    return lengths


def _measure(texts: pa.Array, rules: RepetitionRules) -> list:
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    # Give each text a disjoint symbol range, so one suffix array covers the batch without matching across texts.
    lengths = repeat_lengths(
        text_ids * len(words) + words.dictionary_encode().indices.to_numpy()
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids, lengths)
    in_passage = _repeat_mask(lengths, rules.min_passage)
    word_lengths = pc.utf8_length(words).to_numpy()
    word_chars = segment_sums(word_lengths, offsets)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    return [
        n_words,
        word_chars,
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        segment_sums(_repeat_mask(lengths, rules.window), offsets),
        longest_repeat,
        segment_sums(word_lengths * in_passage, offsets) / np.maximum(word_chars, 1),
        _mask_to_spans(in_passage, text_ids, offsets),
    ]


def _repeat_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least ``min_length`` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, positions + lengths, 0))
        > positions
    )


def _mask_to_spans(
    mask: np.ndarray, text_ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    is_boundary = np.diff(np.where(mask, text_ids, -1), prepend=-1, append=-1) != 0
    starts = np.flatnonzero(mask & is_boundary[:-1])
    ends = np.flatnonzero(mask & is_boundary[1:]) + 1
    text_starts = offsets[text_ids[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
