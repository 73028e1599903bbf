"""Tests for MinHash near-deduplication, checked against all-pairs Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_text,
    strained,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_sorted_tuples
from wearwatch.functions.columns import summarise
from wearwatch.llm.minhash_dedup import (
    MinHash,
    _prune_hot_buckets,
    drop_near_duplicates,
    near_duplicates,
)
from wearwatch.llm.tiles import into_tiles
from wearwatch.sources.tables import create_small_dataframe

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingle_set(text, shingle_size):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def expected_rows(texts, shingle_size):
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in enumerate(texts)
    }

    def is_near_duplicate(left, right):
        n_shared = len(left & right)
        return n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared)

    _, component_ids = brute_force_components(shingles, is_near_duplicate)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return variants around the threshold, a chain of edits, exact duplicates, texts sharing a passage and edge cases."""
    rng = random.Random(5)
    base = generate_text("crowd", 100)
    variants = [apply_random_edits(base, rng.randint(1, 7), rng) for _ in range(320)]
    chain = [generate_text("chain", 120)]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    overlapping = [
        f"{generate_text('passage', 60)} {generate_text(seed, seed % 25)}"
        for seed in range(60)
    ]
    corpus = [
        *variants,
        *chain,
        *overlapping,
        *[base.upper()] * 30,
        *EDGE_CASE_TEXTS * 2,
        LONG_TEXT,
        f"{LONG_TEXT} more",
    ]
    return rng.sample(corpus, len(corpus))


def test_two_word_shingle_components_match_brute_force(spark, texts):
    result = near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert to_sorted_tuples(result, *COLUMNS) == expected_rows(texts, 2)


def test_five_word_shingle_components_match_brute_force_with_broadcast_disabled(
    spark, texts
):
    assert to_sorted_tuples(
        near_duplicates(documents(strained(spark), texts)), *COLUMNS
    ) == expected_rows(texts, 5)


def test_prunes_candidates_for_templated_texts_without_missing_duplicates(
    spark, monkeypatch
):
    def make_templated_text(prefix, n_unique):
        return " ".join(
            [
                *(f"t{i}" for i in range(250)),
                *(f"{prefix}-{i}" for i in range(n_unique)),
            ]
        )

    # Two texts are near-duplicates if they have at most 62 non-template words combined, or if they share those words.
    texts = [make_templated_text(doc_id, 50) for doc_id in range(400)] + [
        make_templated_text(7, 45)
    ]
    texts += [
        make_templated_text(f"short{n_unique}", n_unique)
        for n_unique in (20, 31, 42, 43)
    ]
    tile_inputs = []
    monkeypatch.setattr(
        f"{MinHash.__module__}.into_tiles",
        lambda *args: tile_inputs.append(args[0]) or into_tiles(*args),
    )
    result = near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert (
        to_sorted_tuples(result, *COLUMNS) == expected_rows(texts, 2)
        and result.filter("NOT kept").count() == 3
    )
    assert max(
        to_sorted_tuples(
            tile_inputs[-1].filter("active").groupBy("bucket").count(), "count"
        )
    ) < (100,)
    assert max(to_sorted_tuples(tile_inputs[-1].groupBy("bucket").count(), "count")) > (
        300,
    )


def test_hot_bucket_shingle_counts_are_preaggregated_per_batch(spark, monkeypatch):
    template = " ".join(f"t{i}" for i in range(200))
    docs = create_small_dataframe(
        spark,
        [(node, f"{template} own{node}") for node in range(150)],
        "node bigint, text string",
    )
    agg_inputs = []
    monkeypatch.setattr(
        f"{MinHash.__module__}.summarise",
        lambda *args: agg_inputs.append(args[0]) or summarise(*args),
    )
    entries = docs.selectExpr("node", "0L AS bucket", "true AS active")
    assert (
        _prune_hot_buckets(entries, docs, MinHash(shingle_words=1))
        .filter("active")
        .count()
        == 150
    )
    assert agg_inputs[0].count() <= 4 * 200 + 150
    assert agg_inputs[0].selectExpr("sum(count)").first()[0] == 150 * 201


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = [
        "a b c d e",
        "A\tb\nc  d e f",
        "g h i j",
        "g h i j k",
        "É x",
        "é x",
        "solo",
        "SOLO ",
    ]
    result = near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert [
        component for _, component in to_sorted_tuples(result, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 5, 6, 6]


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    rows = [
        (5, first),
        (5, first),
        (6, f"{first} more"),
        (6, second),
        (7, None),
        (7, None),
        (8, ""),
        (None, first),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
        (5, first),
        (6, second),
        (7, None),
        (8, ""),
        (None, first),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "minhash",
    [MinHash(chunks=3, chunk_size=4), MinHash(chunks=2, chunk_size=5, chunk_errors=2)],
)
def test_probe_match_is_guaranteed_only_up_to_max_distance(minhash):
    def guarantees_probe_match(n_errors):
        error_sets = combinations(range(minhash.chunks * minhash.chunk_size), n_errors)
        return all(
            (~np.isin(minhash.probes, errors)).all(axis=1).any()
            for errors in error_sets
        )

    assert guarantees_probe_match(minhash.max_distance) and not guarantees_probe_match(
        minhash.max_distance + 1
    )


def test_signature_distances_at_threshold_are_binomial_and_rarely_exceed_max_distance():
    minhash, distances = MinHash(shingle_words=1), []
    for pair in range(1500):
        texts = (
            " ".join(f"{pair}-{word}" for word in range(start, start + 90)).encode()
            for start in (0, 10)
        )
        left_signature, right_signature = (
            np.frombuffer(minhash.sketch(text)[1], np.uint16) for text in texts
        )
        distances.append(np.count_nonzero(left_signature != right_signature))
    assert (np.mean(distances), np.std(distances)) == pytest.approx(
        (144 * 0.2, 4.8), rel=0.06
    )
    assert np.mean(np.array(distances) <= minhash.max_distance) >= 0.999
