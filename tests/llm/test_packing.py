"""Tests that sequence packing is lossless and produces a near-minimal number of sequences."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    strained,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wearwatch.llm.jobs import PACKING_TOKENIZER
from wearwatch.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wearwatch.llm.packing_plan import (
    FIT_TOLERANCE,
    best_fit_decreasing,
    fit_repeat_counts,
    exact_fit_patterns,
    plan_sequences,
)
from wearwatch.llm.vocabulary import resolve_tokenizer_file
from wearwatch.sources.folders import read_bytes


@given(st.lists(st.integers(0, 40), min_size=1, max_size=24))
@settings(deadline=None, max_examples=60)
def test_plan_uses_each_chunk_once_and_respects_capacity(counts):
    plan = plan_sequences(np.array([0, *counts]))
    planned_counts = Counter(
        length for pattern in plan.elements() for length in pattern
    )
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts
    assert all(0 < sum(pattern) <= len(counts) for pattern in plan)


def test_pattern_fit_finds_packing_that_best_fit_decreasing_misses():
    histogram = np.bincount([4] * 3000 + [3] * 6000, minlength=11)
    patterns = exact_fit_patterns(histogram)
    assert patterns.T.tolist() == [[4, 3, 3]] and fit_repeat_counts(
        patterns, histogram
    ) == pytest.approx([3000])
    assert (
        plan_sequences(histogram).total(),
        best_fit_decreasing(histogram).total(),
    ) == (3000, 3500)


@given(
    st.lists(st.integers(0, 30) | st.integers(0, 10**6), min_size=1, max_size=8),
    st.sampled_from([1, 1e-3]),
)
@settings(deadline=None, max_examples=60)
def test_pattern_fit_is_within_tolerance_of_brute_force_least_squares(
    counts, tolerance_factor
):
    histogram = np.array([0, *counts])
    tolerance = tolerance_factor * FIT_TOLERANCE
    patterns = exact_fit_patterns(histogram)
    lengths = np.arange(len(histogram))
    scales = np.sqrt(lengths / np.maximum(histogram, 1))
    matrix = (patterns == lengths[:, None, None]).sum(axis=1) * scales[:, None]
    target = histogram * scales
    min_loss = target @ target
    for subset in (
        combo
        for size in lengths[1:]
        for combo in combinations(range(patterns.shape[1]), size)
    ):
        repeats = np.linalg.lstsq(matrix[:, subset], target)[0].clip(0)
        min_loss = min(min_loss, np.sum((matrix[:, subset] @ repeats - target) ** 2))
    repeats = fit_repeat_counts(patterns, histogram, tolerance)
    assert (repeats >= 0).all() and np.sum(
        (matrix @ repeats - target) ** 2
    ) <= min_loss + tolerance * (target @ target)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_realistic_histogram_packs_near_lower_bound_at_any_scale(scale):
    lengths = np.random.default_rng(0).lognormal(4.4, 0.9, 5000).astype(int) % 256 + 1
    plan = plan_sequences(np.bincount(lengths, minlength=257) * scale)
    assert plan.total() <= 1.002 * math.ceil(int(lengths.sum()) * scale / 256)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    path, capacity = resolve_tokenizer_file(name), 128
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a " * 127,
        "a " * 128,
        *(generate_text(size, size, "south") for size in range(90)),
    ]
    packed = pack_chunks(
        tokenize_and_chunk(
            with_conflicting_columns(documents(spark, texts)), path, capacity
        ),
        capacity,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, *_ in assemble_sequences(packed).collect()
    }
    restored = [[] for _ in texts]
    for doc_id, chunk_no, start, length, sequence_id, offset in to_sorted_tuples(
        packed.drop("ids")
    ):
        assert start == chunk_no * capacity == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_buffer(read_bytes(spark, path))
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == capacity
    )
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, restored))
        > (len(sequences) - 4) * capacity
    )


def test_duplicate_chunks_get_distinct_positions_regardless_of_partitioning(spark):
    chunks = (
        strained(spark)
        .range(900)
        .selectExpr("nullif(id % 2, 0) AS doc_id", "IF(id < 600, 3, 4) AS length")
    )
    packed = pack_chunks(chunks.withColumn("offset", lit("mine")), capacity=10)
    assert to_sorted_tuples(packed, "sequence_id", "offset") == [
        (sequence_id, offset) for sequence_id in range(300) for offset in (0, 4, 7)
    ]
    assert to_sorted_tuples(packed) == to_sorted_tuples(
        pack_chunks(chunks.repartition(5), capacity=10)
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                documents(spark, []), resolve_tokenizer_file(PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            spark.sql("SELECT explode(array(0, 5, 11, NULL)) AS length"), capacity=10
        )
