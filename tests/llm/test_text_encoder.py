"""Tests that the encoder's fast paths preserve token IDs and are disabled for incompatible tokenizers."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS
from wearwatch.llm.jobs import PACKING_TOKENIZER
from wearwatch.llm.text_encoder import TextEncoder


def load(name=PACKING_TOKENIZER):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.fixture(scope="module")
def library():
    return load()


@pytest.fixture(scope="module")
def encoder(library):
    return TextEncoder(library.to_str())


def assert_same_ids(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x460))
        | st.text(" aSsİßÉЖ1'.,<|"),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert_same_ids(encoder, library, texts)


def test_both_fast_paths_match_reference_on_edge_cases(encoder, library):
    assert encoder.by_word and encoder.by_letter
    assert_same_ids(
        encoder,
        library,
        [*filter(None, EDGE_CASE_TEXTS), "word<|endoftext|> word<| IT'S dogs' é."],
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda library: library.add_tokens(["ing."]),
        lambda library: setattr(
            library, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
)
def test_letter_fast_path_is_disabled_when_tokens_can_span_letters_and_punctuation(
    change,
):
    change(library := load())
    encoder = TextEncoder(library.to_str())
    assert encoder.by_word and not encoder.by_letter
    assert_same_ids(encoder, library, ["Still singing. Été!"])


def test_word_fast_path_is_disabled_when_tokenizer_preserves_spaces():
    assert not TextEncoder(load("byte_bpe_50k.json").to_str()).by_word
