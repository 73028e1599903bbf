"""Tests for toxicity text normalization, matching, scoring and lexicon training. All abusive text is synthetic."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wearwatch.llm.folding import fold_words
from wearwatch.llm.lexicon import Lexicon, Matcher
from wearwatch.llm.toxicity import score_toxicity, train_lexicon
from wearwatch.sources.tables import create_small_dataframe

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"


def match_terms(text):
    return dict(Matcher(Lexicon().weights, Lexicon().exceptions).match(text)[0])


@pytest.mark.parametrize(
    "spelling",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіοt",
        "ｉｄｉｏｔ",
        "id​iot",
        "idiot$$$",
        "idio7s",
    ],
)
def test_matches_obfuscated_spellings(spelling):
    assert match_terms(f"you {spelling}.") == {"idiot*": 1}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1oser, w0rthle$$ $cum", {"loser*": 1, "worthless": 1, "scum": 1}),
        ("Shut\n  up, fool, fool", {"shut up": 1, "fool": 2}),
        ("an oxymoron in scrap paper", {}),
        ("Take out the trash, then the trash can and the trash bags", {}),
        ("the trash can holds trash", {"trash": 1}),
        ("knee-jerk jerk", {"jerk": 1}),
    ],
)
def test_terms_match_whole_words_outside_exception_phrases(text, expected):
    assert match_terms(text) == expected


def test_normalization_preserves_numbers():
    assert fold_words("Room 455 costs $5!") == ["room", "455", "costs", "5"]


def test_scores_match_brute_force(spark):
    lexicon, rng = Lexicon(), random.Random(0)
    phrases = [
        term.replace("*", suffix)
        for term in (*lexicon.weights, *lexicon.exceptions)
        for suffix in ("", "s")
    ]
    vocabulary = [
        *phrases,
        *" ".join(phrases).split(),
        *generate_text(0, 300).replace(".", "").split(),
        "oxymoron",
        "scrap",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=size)) for size in range(150)]

    def find_spans(words, phrase):
        *head, last = phrase.split()
        for end, word in enumerate(words):
            last_word_matches = (
                word.startswith(last[:-1]) if last.endswith("*") else word == last
            )
            if (
                last_word_matches
                and end >= len(head)
                and words[end - len(head) : end] == head
            ):
                yield end - len(head), end

    def compute_expected_score(words):
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(words, phrase)
        ]
        matches = (
            (weight, *span)
            for term, weight in lexicon.weights.items()
            for span in find_spans(words, term)
        )
        total = sum(
            weight
            for weight, start, end in matches
            if not any(a <= start and end <= b for a, b in exception_spans)
        )
        return 1 / (1 + math.exp(3 - total / math.sqrt(len(words) + 50)))

    scored_rows = collect_sorted_by_id(score_toxicity(documents(spark, texts)))
    assert [row.score for row in scored_rows] == pytest.approx(
        [compute_expected_score(text.split()) for text in texts], abs=1e-12
    )


def test_score_is_length_normalized_and_terms_match_at_end_of_text(spark):
    insult = "you stupid idiot"
    short_row, long_row = collect_sorted_by_id(
        score_toxicity(documents(spark, [insult, f"{LONG_TEXT} {insult}"]))
    )
    assert (short_row.predicted, long_row.predicted) == (1, 0)
    assert short_row.matches == long_row.matches == [("idiot*", 1), ("stupid*", 1)]


def test_edge_case_and_duplicate_rows_get_minimum_score_and_preserve_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    )
    scored_rows = (
        score_toxicity(docs_df)
        .select(F.round("score", 3), "predicted", "kept")
        .collect()
    )
    assert scored_rows == [(0.047, 0, "mine")] * 2 * len(EDGE_CASE_TEXTS)
    assert score_toxicity(docs_df.limit(0)).count() == 0
    assert score_toxicity(docs_df, Lexicon({}, ())).agg(F.max("predicted")).first() == (
        0,
    )


def make_labelled_rows():
    """Build rows whose toxic texts share a synthetic stem, plus 40 near-duplicates, a null text and a null label."""
    rng = random.Random(2)
    rows = [
        (key, generate_text(key, rng.randint(30, 300)), int(key % 5 == 0))
        for key in range(600)
    ]

    def append_toxic_terms(text):
        return text + "".join(
            f" zorb{generate_text(rng.random(), 1)}"
            for _ in range(2 + len(text) // 400)
        )

    rows = [
        (key, append_toxic_terms(text) if toxic else text, toxic)
        for key, text, toxic in rows
    ]
    near_duplicates = [
        (1000 + 2 * key, f"{rows[0][1]} marmalade {key}", 1) for key in range(40)
    ]
    return [*rows, *near_duplicates, (2000, None, 0), (2002, "zorb", None)]


def test_learned_stems_generalize_to_held_out_texts(spark):
    labelled_df = create_small_dataframe(spark, make_labelled_rows(), LABELLED_SCHEMA)
    lexicon = train_lexicon(labelled_df.filter("doc_id % 2 = 0"))
    held_out_df = score_toxicity(labelled_df.filter("doc_id % 2 = 1"), lexicon)
    assert held_out_df.filter("predicted != toxic").count() <= 2
    assert (
        score_toxicity(
            documents(spark, [f"{generate_text('jam', 60)} marmalade"]), lexicon
        )
        .first()
        .predicted
        == 0
    )
    assert train_lexicon(labelled_df.filter("doc_id % 2 = 0").repartition(5)) == lexicon


def make_short_rows(keys, insults):
    """Build short labelled rows. Texts with odd keys are toxic and end in a synthetic insult repeated three times."""
    suffixes = {
        key: f" {insults[key // 2 % len(insults)]}" * 3 * (key % 2) for key in keys
    }
    return [
        (key, generate_text(key, 40) + suffix, key % 2)
        for key, suffix in suffixes.items()
    ]


def test_training_deduplicates_long_near_duplicates_without_masking_other_terms(spark):
    insults = ["zorbag", "quaffod", "wumphy", "gronjd"]
    long_toxic_text = generate_text("rant", 3000, "south") + " zorbag" * 30
    near_duplicates = [
        (1000 + key, f"{long_toxic_text} {key}", 1) for key in range(300)
    ]
    lexicon = train_lexicon(
        create_small_dataframe(
            spark,
            make_short_rows(range(200), insults) + near_duplicates,
            LABELLED_SCHEMA,
        )
    )
    held_out_df = score_toxicity(
        create_small_dataframe(
            spark, make_short_rows(range(200, 300), insults), LABELLED_SCHEMA
        ),
        lexicon,
    )
    assert held_out_df.filter("predicted != toxic").count() == 0
    assert lexicon == train_lexicon(
        create_small_dataframe(
            spark,
            make_short_rows(range(200), insults) + near_duplicates[:1],
            LABELLED_SCHEMA,
        )
    )


def test_training_learns_every_required_term_in_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(
        "wearwatch.llm.toxicity._TERMS_PER_MATCHER", 1500, raising=False
    )
    insults = ["".join(letters) for letters in product("bcdfghjkmnpqr", repeat=3)]
    toxic_rows = [
        (key, f"{insult} " * 4 + str(key), 1) for key, insult in enumerate(insults * 4)
    ]
    clean_rows = [(-key, f"fine {key}", 0) for key in range(len(toxic_rows))]
    lexicon = train_lexicon(
        spark.createDataFrame(toxic_rows + clean_rows, LABELLED_SCHEMA),
        start=Lexicon({}),
        max_examples=len(toxic_rows),
    )
    assert len(lexicon.weights) == 2197 and set(lexicon.weights) == set(insults)


def test_training_keeps_near_duplicates_with_different_labels(spark):
    rows = [
        (key, generate_text(key // 2, 100) + " zorbag" * 2 * (key % 2), key % 2)
        for key in range(10)
    ]
    assert (
        "zorbag"
        in train_lexicon(create_small_dataframe(spark, rows, LABELLED_SCHEMA)).weights
    )


@pytest.mark.parametrize("rows", [[], [(1, "fine", 0), (2, "awful", None)]])
def test_training_without_both_classes_returns_default_lexicon(spark, rows):
    assert (
        train_lexicon(create_small_dataframe(spark, rows, LABELLED_SCHEMA)) == Lexicon()
    )


def test_training_on_null_and_empty_texts_keeps_default_weights(spark):
    lexicon = train_lexicon(
        create_small_dataframe(spark, [(1, None, 0), (2, "", 1)], LABELLED_SCHEMA)
    )
    assert lexicon.weights == Lexicon().weights
