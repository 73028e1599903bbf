"""Tests for top-k search, checked against brute-force BM25 scoring in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    strained,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wearwatch.llm.batches import sizes_to_offsets
from wearwatch.llm.impact_index import POSTING_DTYPE, Bm25, build_index, unpack_postings
from wearwatch.llm.ranked_search import top_k_in_segment, search_documents, search_index
from wearwatch.sources.tables import create_small_dataframe

TEXTS = [
    *(generate_text(seed, seed % 90) for seed in range(500)),
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    *[generate_text("copy", 20)] * 250,
]
QUERIES = [
    *(generate_text(f"q{size}", size) for size in range(12)),
    generate_text("copy", 20),
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    "KA, kA; ka_ke",
]


def terms_of(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_bm25(texts, queries, k, k1=20, b=50):
    docs = {
        doc_id: counts
        for doc_id, text in enumerate(texts)
        if (counts := Counter(terms_of(text)))
    }
    n_terms = sum(counts.total() for counts in docs.values())
    doc_freqs = Counter(t for c in docs.values() for t in c)
    idf_weights = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    results = []
    for item_id, terms in enumerate(map(set, map(terms_of, queries))):
        scores = {}
        for doc_id, counts in docs.items():
            length_norm = 100 - b + b * counts.total() * len(docs) // n_terms
            matches = (
                (idf_weights[term], counts[term]) for term in terms & counts.keys()
            )
            scores[doc_id] = sum(
                idf * (10**9 * tf // (1000 * tf + k1 * length_norm))
                for idf, tf in matches
            )
        top_k = sorted(
            (doc_id for doc_id in docs if scores[doc_id]),
            key=lambda doc_id: -scores[doc_id],
        )[:k]
        results += [
            (item_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_k, 1)
        ]
    return results


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("k", [1, 50, 10_000])
def test_ranking_matches_brute_force(spark, k):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    queries = with_conflicting_columns(items(spark, QUERIES))
    assert to_sorted_tuples(search_documents(docs, queries, k)) == brute_force_bm25(
        TEXTS, QUERIES, k
    )


def test_saved_multi_segment_index_supports_multiple_query_blocks(spark, tmp_path):
    session = strained(spark)
    build_index(
        documents(session, TEXTS), Bm25(12, 75), segment_documents=40
    ).write.parquet(str(tmp_path / "index"))
    index = session.read.parquet(str(tmp_path / "index"))
    hits = search_index(index, items(session, QUERIES), 7, block_bytes=4000)
    assert to_sorted_tuples(hits) == brute_force_bm25(TEXTS, QUERIES, 7, k1=12, b=75)
    assert max(index.agg(F.max("size"), F.max(F.size("keys"))).first()) < 80
    for postings in index.filter("term = 'ka'").toArrow()["postings"]:
        assert (
            np.diff(np.frombuffer(postings.as_py(), POSTING_DTYPE)["impact"]) <= 0
        ).all()


def test_falls_back_to_full_index_when_queries_exceed_one_block(spark):
    hits = search_documents(
        documents(spark, TEXTS[:200]), items(spark, QUERIES[:12]), 5, block_bytes=2500
    )
    assert to_sorted_tuples(hits) == brute_force_bm25(TEXTS[:200], QUERIES[:12], 5)


def test_vocabulary_filters_posting_lists_without_changing_document_lengths(spark):
    docs = documents(spark, TEXTS[:50]).coalesce(1)
    full_index = build_index(docs)
    filtered_index = build_index(docs, vocabulary=["ka", "unheard"])
    assert to_sorted_tuples(filtered_index, "term") == [("ka",), (None,)]
    assert np.array_equal(
        *(
            unpack_postings(index.filter("term = 'ka'").toArrow()["postings"])
            for index in (full_index, filtered_index)
        )
    )


def test_handles_null_and_duplicate_keys_in_documents_and_queries(spark):
    docs = create_small_dataframe(
        spark,
        [(None, "a"), ("y", "a"), ("x", "a"), ("x", "a"), ("z", "b")],
        "name string, text string",
    )
    hits = search_documents(
        docs, items(spark, ["a", "a", "b", "c"], [None, 1, 1, 2]), key="name"
    )
    assert to_sorted_tuples(hits, "item_id", "rank", "name") == [
        *((1, rank, name) for rank, name in enumerate(["z", "x", "x", "y", None], 1)),
        *((None, rank, name) for rank, name in enumerate(["x", "x", "y", None], 1)),
    ]


@pytest.mark.parametrize(
    ("texts", "queries"),
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "b"])],
)
def test_no_matches_returns_empty_result_with_expected_columns(spark, texts, queries):
    hits = search_documents(documents(spark, texts), items(spark, queries))
    assert hits.count() == 0 and hits.columns == ["item_id", "rank", "doc_id", "score"]


def search_posting_lists(impacts, weights, k, floor=1):
    """Run a top-k search over an impact matrix with one row per posting list and one column per document."""
    posting_lists = [
        [(doc, row[doc]) for doc in np.argsort(-row, kind="stable") if row[doc]]
        for row in impacts
    ]
    postings = np.array(
        [entry for entries in posting_lists for entry in entries], POSTING_DTYPE
    )
    offsets = sizes_to_offsets(list(map(len, posting_lists)))
    return top_k_in_segment(
        postings,
        offsets[:-1],
        offsets[1:],
        np.array(weights),
        impacts.shape[1],
        k,
        floor,
    )


@given(
    st.integers(0, 10**6),
    st.integers(1, 8),
    st.integers(1, 30),
    st.sampled_from([2, 5, 1000]),
    st.floats(0, 1),
)
@settings(deadline=None, max_examples=80)
def test_segment_search_returns_exact_top_k_and_scores_including_ties(
    seed, n_lists, k, n_levels, floor_fraction
):
    rng = np.random.default_rng(seed)
    has_posting = rng.random((n_lists, 900)) < rng.random((n_lists, 1))
    impacts = rng.integers(1, n_levels, has_posting.shape) * has_posting
    impacts[:, 0], weights = 1, rng.integers(1, 4, n_lists) ** 4
    scores = weights @ impacts
    floor = 1 + int(floor_fraction**3 * scores.max())
    expected_ids = np.flatnonzero(scores >= max(np.sort(scores)[-k], floor))
    doc_ids, actual_scores, _ = search_posting_lists(impacts, weights, k, floor)
    assert (
        doc_ids.tolist() == expected_ids.tolist()
        and actual_scores.tolist() == scores[expected_ids].tolist()
    )


def test_segment_search_terminates_early_once_top_k_is_final():
    impacts = np.random.default_rng(0).integers(1, 100, (3, 5000))
    impacts[:, :10] = 1000
    doc_ids, _, n_read = search_posting_lists(impacts, [1, 2, 3], k=5)
    assert doc_ids.tolist() == list(range(10)) and n_read < impacts.size / 50
    doc_ids, _, n_read = search_posting_lists(
        impacts[:, 10:], [1, 2, 3], k=5, floor=6000
    )
    assert not len(doc_ids) and n_read < impacts.size / 50
