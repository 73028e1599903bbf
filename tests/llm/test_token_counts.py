"""Tests that token counts from the shared trie match segmenting each text independently."""

import math
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wearwatch.llm.jobs import PIECE_MODEL
from wearwatch.llm.token_counts import (
    UnigramModel,
    count_tokens,
    log_probabilities,
    token_totals,
)
from wearwatch.llm.vocabulary import PieceVocabulary, resolve_tokenizer_file
from wearwatch.sources.folders import read_bytes

PIECES = {
    "a": -2.0,
    "b": -3.0,
    "ab": -5.0,
    "ba": -4.0,
    "aab": -6.0,
    "abab": -11.0,
    "bé": -1.0,
}


def enumerate_segmentations(word):
    """Yield (score, token count) for every segmentation of a word. The unknown é falls back to two byte tokens."""
    if not word:
        yield 0.0, 0
    for piece, (score, count) in (
        {piece: (score, 1) for piece, score in PIECES.items()} | {"é": (-21.0, 2)}
    ).items():
        if word.startswith(piece):
            yield from (
                (score + suffix_score, count + suffix_count)
                for suffix_score, suffix_count in enumerate_segmentations(
                    word[len(piece) :]
                )
            )


@given(st.lists(st.text("abé", max_size=9), max_size=12))
@settings(deadline=None)
def test_terminals_use_most_likely_segmentation_with_fewest_tokens_on_ties(words):
    best = [
        max(
            enumerate_segmentations(word),
            key=lambda candidate: (candidate[0], -candidate[1]),
        )
        for word in words
    ]
    assert UnigramModel(PIECES, has_bytes=True).terminals(words) == [
        (count, score * 1e6) for score, count in best
    ]


def test_shared_prefix_is_scored_once(monkeypatch):
    model = UnigramModel(PIECES, has_bytes=True)
    scored_prefixes = []
    new_node = model._new_node
    monkeypatch.setattr(
        model,
        "_new_node",
        lambda word, path: scored_prefixes.append(word[: len(path)])
        or new_node(word, path),
    )
    model.terminals(["abab", "abb", "ab", "abab"])
    assert scored_prefixes == ["a", "ab", "aba", "abab", "abb"]


def test_long_word_peak_memory_is_under_one_byte_per_character():
    word = "ba" * 50_000
    tracemalloc.start()
    result = UnigramModel(PIECES, has_bytes=True).terminals([word])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result == [(50_000, -4e6 * 50_000)] and peak < len(word)


def test_log_probabilities_converts_ranks_and_preserves_real_scores():
    converted = log_probabilities({"a": -2.0, "b": -1.0, "c": -1e9})
    assert [math.exp(converted[piece]) for piece in "bac"] == pytest.approx(
        [6 / 11, 3 / 11, 2 / 11]
    )
    assert log_probabilities({"a": -2.5, "b": -1.0}) == {"a": -2.5, "b": -1.0}


def test_counts_match_viterbi_over_each_full_text(spark):
    path = resolve_tokenizer_file(PIECE_MODEL)
    log_probs = log_probabilities(PieceVocabulary(read_bytes(spark, path)).scores)
    scores = {piece: round(value * 1e6) for piece, value in log_probs.items()}
    unknown_score = min(scores.values()) - 10**7

    def run_viterbi(text):
        normalized = f" {text}".replace("▁", " ") if text else ""
        best = [(0, 0)]
        for end in range(1, len(normalized) + 1):
            starts = [
                start
                for start in range(max(end - 16, 0), end)
                if normalized[start:end] in scores
            ]
            candidates = [
                (best[start][0] + scores[normalized[start:end]], best[start][1] - 1)
                for start in starts
            ]
            if normalized[end - 1] not in scores:
                candidates.append(
                    (
                        best[-1][0] + unknown_score,
                        best[-1][1] - len(normalized[end - 1].encode()),
                    )
                )
            best.append(max(candidates))
        return -best[-1][1], best[-1][0] / 1e6

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 80, language)
            for seed in range(5)
            for language in ("north", "south", "east")
        ),
    ]
    rows = collect_sorted_by_id(
        count_tokens(with_conflicting_columns(documents(spark, texts)), path)
    )
    assert [(row.n_tokens, row.log_prob) for row in rows] == list(
        map(run_viterbi, texts)
    )


def test_counts_handle_long_texts_duplicate_or_null_ids_and_empty_input(spark):
    docs = documents(
        spark, [LONG_TEXT, LONG_TEXT, f"{LONG_TEXT} {LONG_TEXT}"], [1, 1, None]
    )
    (_, n_copies, copies_total), (_, _, concatenated_total) = to_sorted_tuples(
        token_totals(
            count_tokens(docs, resolve_tokenizer_file(PIECE_MODEL)), ["doc_id"]
        )
    )
    assert n_copies == 2 and copies_total == concatenated_total > 400_000
    assert count_tokens(docs.limit(0), resolve_tokenizer_file(PIECE_MODEL)).count() == 0
