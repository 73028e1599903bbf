"""Tests for line-level deduplication, checked against brute-force line counts in plain Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    strained,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wearwatch.llm import repeat_filter
from wearwatch.llm.line_dedup import LineRule, drop_repeated_lines, repeated_lines
from wearwatch.llm.repeat_filter import find_duplicate_candidates
from wearwatch.sources.scratch import materialize

SHARED_LINES = [
    "Accept all cookies",
    " \tACCEPT all cookies\r",
    "Menü",
    "MENÜ",
    " Menü",
    "",
    " ",
    "é",
    "a\x0bb",
]


def key_of(line):
    return line.encode().strip().lower().decode()


def brute_force_line_dedup(texts, rule):
    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freqs = Counter(key for lines in doc_lines for key in set(map(key_of, lines)))
    seen, results = set(), []
    for doc_id, lines in enumerate(doc_lines):
        dropped = set()
        for line_no, key in enumerate(map(key_of, lines)):
            keep_as_first = rule.keep_first and key not in seen
            if (
                len(key) >= rule.min_chars
                and doc_freqs[key] >= rule.min_documents
                and not keep_as_first
            ):
                dropped.add(line_no)
            seen.add(key)
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        results.append((doc_id, kept_text, len(lines), sorted(dropped)))
    return results


def collect_results(cleaned):
    rows = cleaned.select("doc_id", "kept_text", "n_lines", "dropped_lines").collect()
    return sorted(map(tuple, rows), key=lambda row: (row[0] is not None, row))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    line_pool = [*SHARED_LINES, *(generate_text(seed, 5) for seed in range(150))]
    mixed_texts = [
        "\n".join(
            rng.choices(line_pool, k=rng.randint(1, 12))
            + [generate_text(f"own{n}", 30)]
        )
        for n in range(200)
    ]
    return [
        *mixed_texts,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "Menü\n" * 50_000,
        *["one group\nof copies"] * 110,
    ]


@pytest.mark.parametrize(
    "rule",
    [
        LineRule(),
        LineRule(min_documents=2, keep_first=True),
        LineRule(3, min_chars=0),
        LineRule(2, min_chars=5),
    ],
)
def test_line_dedup_matches_brute_force(spark, texts, rule):
    assert collect_results(
        drop_repeated_lines(documents(spark, texts), rule)
    ) == brute_force_line_dedup(texts, rule)


def test_line_dedup_matches_brute_force_with_broadcast_disabled(spark, texts):
    rule = LineRule(min_documents=4, keep_first=True)
    cleaned = drop_repeated_lines(documents(strained(spark), texts), rule)
    assert collect_results(cleaned) == brute_force_line_dedup(texts, rule)


def test_counts_each_line_once_per_document(spark):
    texts = ["twice\ntwice\nten"] * 9 + ["TEN\nrest"]
    assert (
        to_sorted_tuples(drop_repeated_lines(documents(spark, texts)), "kept_text")
        == [("rest",)] + [("twice\ntwice",)] * 9
    )


def test_handles_null_and_duplicate_keys_and_conflicting_columns(spark):
    docs = documents(
        spark,
        ["b\nshared", "shared\na", "shared\na", "c\nshared", "shared"],
        [1, 1, 1, None, 0],
    )
    docs = with_conflicting_columns(docs).withColumns(
        dict.fromkeys(["n_lines", "document", "places"], lit("mine"))
    )
    cleaned = drop_repeated_lines(docs, LineRule(min_documents=5, keep_first=True))
    assert collect_results(cleaned) == [
        (None, "c\nshared", 2, []),
        (0, "", 1, [0]),
        (1, "a", 2, [0]),
        (1, "a", 2, [0]),
        (1, "b", 2, [1]),
    ]
    assert set(to_sorted_tuples(cleaned, "document", "places", "kept")) == {
        ("mine",) * 3
    }


def test_repeated_lines_reports_hash_and_first_occurrence(spark):
    duplicates = repeated_lines(
        documents(spark, ["alone", "x\n Menu\nmenu", "MENU"]), LineRule(min_documents=2)
    )
    assert to_sorted_tuples(duplicates) == [(hashlib.sha256(b"menu").digest(), 2, 1, 1)]


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        LineRule(min_documents=1)


@pytest.mark.parametrize("session", [lambda spark: spark, strained])
def test_candidates_include_all_duplicates_and_few_false_positives(spark, session):
    value_expr = "CASE WHEN id < 30000 THEN 0 WHEN id < 32000 THEN id % 1000 + 1 ELSE id END AS value"
    df = materialize(
        session(spark).range(90_000, numPartitions=7).selectExpr("id", value_expr)
    )
    candidates = find_duplicate_candidates(df, "value")
    assert (
        candidates.filter("id < 32000").count() == 32_000
        and candidates.filter("id >= 32000").count() < 58_000 / 200
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1)), min_size=1
    ),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=60)
def test_merged_filters_contain_exactly_the_bits_set_more_than_once(probes, n_tasks):
    probes = [(word // 60 * 60, bits) for word, bits in probes]
    seen_once, seen_twice = np.zeros((2, 384), np.int64)
    for word, bits in probes:
        seen_twice[word] |= seen_once[word] & bits
        seen_once[word] |= bits
    task_tables = [
        pa.table(list(zip(*task_probes)), ["_word", "_bits"])
        for n in range(n_tasks)
        if (task_probes := probes[n::n_tasks])
    ]
    partial_filters = pa.Table.from_batches(
        repeat_filter._build_sparse_filters(table, 256) for table in task_tables
    ).sort_by("section")
    pages = [
        page.values()
        for batch in repeat_filter._merge_filters(partial_filters.to_batches(), 256)
        for page in batch.to_pylist()
    ]
    assert dict(pages) == {
        page_no: page
        for page_no, page in enumerate(seen_twice.reshape(3, -1).tolist())
        if any(page)
    }
