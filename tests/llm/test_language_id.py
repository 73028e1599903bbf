"""Tests for language identification on synthetic languages, evaluated on held-out texts."""

import random
import re
import string

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wearwatch.llm.language_id import (
    LanguageModel,
    _build_compressor,
    identify_languages,
    train_languages,
)
from wearwatch.sources.tables import create_small_dataframe

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 100, language), language)
        for seed in range(40)
        for language in SYLLABLES
    ]
    rows += [rows[1]] * 100 + [
        (None, "north"),
        ("123", "digits"),
        (generate_text(0, 50), None),
    ]
    return train_languages(
        create_small_dataframe(spark, rows, SCHEMA),
        max_examples=30,
        dictionary_bytes=8192,
    )


def predict_languages(spark, model, texts):
    return [
        row[2:]
        for row in collect_sorted_by_id(
            identify_languages(documents(spark, texts), model)
        )
    ]


def test_dictionaries_are_bounded_and_ordered_by_language_frequency(model):
    assert list(model.dictionaries) == ["south", "north", "east"]
    assert all(8000 < len(content) <= 8193 for content in model.dictionaries.values())


def test_identifies_held_out_texts_regardless_of_length_and_case(spark, model):
    cases = [
        (generate_text(f"new{size}", size, language), language)
        for size in (8, 30, 300, 3000)
        for language in SYLLABLES
    ]
    cases += [
        (text.upper().replace(" ", "!! "), language) for text, language in cases
    ] + [(LONG_TEXT, "north")]
    predictions = predict_languages(spark, model, [text for text, _ in cases])
    assert [(lang_pred, rejected) for lang_pred, _, rejected in predictions] == [
        (language, False) for _, language in cases
    ]


def test_scores_full_text_and_mixed_languages_reduce_margin(spark, model):
    mixed, monolingual = predict_languages(
        spark,
        model,
        [
            f"{generate_text(1, 2000, 'south')} {generate_text(2, 9000)}",
            generate_text(2, 9000),
        ],
    )
    assert mixed[0] == monolingual[0] == "north" and 0 < mixed[1] < monolingual[1] <= 1


def test_repeated_words_are_not_deduplicated(spark, model):
    texts = [
        f"{generate_text(seed, 30)} " * 100 + generate_text(seed, 90, "south")
        for seed in range(100, 110)
    ]
    assert {
        lang_pred for lang_pred, _, _ in predict_languages(spark, model, texts)
    } == {"north"}


def test_score_matches_direct_compression(spark, model):
    texts = [
        generate_text(1, 5),
        generate_text(2, 4000, "east"),
        f"{generate_text(3, 40, 'south')} " * 50,
        LONG_TEXT,
    ]
    for text, (lang_pred, score, _) in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        data = re.sub(r"\W+", " ", f" {text} ").encode()
        chunks = [
            data[offset : offset + 1024] + bytes(32)
            for offset in range(0, len(data), 1024)
        ]
        compressed = (
            (map(_build_compressor(content).compress, chunks), lang)
            for lang, content in model.dictionaries.items()
        )
        (best_size, best_lang), (second_size, _), _ = sorted(
            (sum(map(len, frames)), lang) for frames, lang in compressed
        )
        assert (lang_pred, score) == (best_lang, 1 - best_size / second_size)


def test_rejects_unseen_language_and_random_letters(spark, model):
    rng = random.Random(0)
    unseen_syllables = "dha gwy ym wch zig fup hja ort elm ska".split()
    texts = [
        " ".join(
            "".join(rng.choices(units, k=rng.randint(min_units, 3 * min_units)))
            for _ in range(n_words)
        )
        for units, min_units in ((unseen_syllables, 1), (string.ascii_lowercase, 3))
        for n_words in [10, 50, 400] * 10
    ]
    assert all(rejected for _, _, rejected in predict_languages(spark, model, texts))


def test_tie_resolves_to_first_language_and_is_rejected(spark, model):
    tied_model = LanguageModel(dict.fromkeys(["z", "a"], model.dictionaries["north"]))
    assert predict_languages(spark, tied_model, [generate_text(9, 50)]) == [
        ("z", 0.0, True)
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and {row.kept for row in rows} == {
        "mine"
    }
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred, row.score, row.rejected) != ("und", 0.0, True)
        ) == has_letter


def test_handles_single_language_model_empty_model_and_empty_input(spark, model):
    single_language_model = LanguageModel({"north": model.dictionaries["north"]})
    assert [
        (lang_pred, rejected)
        for lang_pred, _, rejected in predict_languages(
            spark, single_language_model, [generate_text(9, 50)]
        )
    ] == [("north", False)]
    assert predict_languages(
        spark, train_languages(create_small_dataframe(spark, [], SCHEMA)), ["word"]
    ) == [("und", 0.0, True)]
    assert predict_languages(spark, model, []) == []
