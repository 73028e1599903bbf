"""Tests for repetition metrics, checked against brute-force n-gram enumeration."""

import random
import re
from collections import Counter
from itertools import count, groupby, pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from wearwatch.llm.repetition import RepetitionRules, check_repetition, suffix_array


@given(st.lists(st.integers(0, 2), max_size=70))
@settings(deadline=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    order, lcp = suffix_array(np.array(symbols, np.int64))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in pairwise(order)
    ]


def repeated_ngram_positions(words, size):
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    ngram_counts = Counter(ngrams)
    return sorted(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(size)
        }
    )


def expected_metrics(text, min_passage):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    covered = repeated_ngram_positions(words, min_passage)
    n_chars = sum(map(len, words))
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
    ]
    return (
        len(words),
        n_chars,
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:line_no] for line_no, line in enumerate(lines)),
        len(repeated_ngram_positions(words, 3)),
        next(size for size in count() if not repeated_ngram_positions(words, size + 1)),
        sum(len(words[pos]) for pos in covered) / max(n_chars, 1),
        [(run[0], run[-1] + 1) for run in runs],
    )


def test_metrics_match_brute_force_for_each_document_independently(spark):
    rng = random.Random(4)
    tokens = ["a ", "a\n", "A ", "éé ", "<b> ", "\n", " \n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS[:-1], *texts[:20], "again " * 60]
    rows = collect_sorted_by_id(
        check_repetition(documents(spark, texts), RepetitionRules(min_passage=4))
    )
    assert [row[2:10] for row in rows] == [expected_metrics(text, 4) for text in texts]


def numbered(start, end):
    return " ".join(f"w{i:04d}" for i in range(start, end))


def test_thresholds_are_inclusive(spark):
    def with_repeated_passage(n_words, passage_length):
        return f"{numbered(0, n_words - passage_length)} {numbered(0, passage_length)}"

    def with_repeated_trigram(n_words, n_repeats):
        return " ".join(
            [
                *(f"a b c x{i}" for i in range(n_repeats)),
                numbered(4 * n_repeats, n_words),
            ]
        )

    cases = {
        numbered(0, 49): (True, False),
        numbered(0, 50): (False, True),
        with_repeated_trigram(60, 10): (False, True),
        with_repeated_trigram(59, 10): (True, False),
        with_repeated_passage(100, 15): (False, True),
        with_repeated_passage(100, 16): (False, False),
        with_repeated_passage(3000, 200): (False, True),
        with_repeated_passage(3000, 201): (False, False),
    }
    rows = collect_sorted_by_id(
        check_repetition(with_conflicting_columns(documents(spark, cases)))
    )
    assert [(row.base_failed, row.kept) for row in rows] == list(cases.values())


def test_handles_long_text_fully_repetitive_text_and_empty_input(spark):
    passage = generate_text("passage", 40, "east")
    long_row, repetitive_row = collect_sorted_by_id(
        check_repetition(
            documents(spark, [f"{passage} {LONG_TEXT} {passage}", "a " * 100_000])
        )
    )
    assert (long_row.longest_repeat, long_row.repeat_spans) == (
        40,
        [(0, 40), (200_040, 200_080)],
    )
    assert (
        repetitive_row.longest_repeat,
        repetitive_row.covered_fraction,
        repetitive_row.kept,
    ) == (99_999, 1.0, False)
    assert check_repetition(documents(spark, [])).count() == 0
