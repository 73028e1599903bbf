"""Text encoding that produces the same token IDs as a ``tokenizers`` definition, faster than encoding every text."""

import os
import re
import string
from functools import cache
from itertools import chain, product

import pyarrow as pa
from tokenizers import Tokenizer

from wearwatch.llm.batches import split_words
from wearwatch.llm.word_cache import WordCache, concat_lists

# Covers each word category that pre-tokenizers distinguish, to check that whitespace acts only as a delimiter.
_PROBE_WORDS = ("word", "Two", "42", "!?", "'s", "été", "語")
# Latin and Cyrillic letters. No two of them combine under Unicode normalisation.
_LETTERS = [
    letter
    for letter in map(chr, chain(range(0x250), range(0x400, 0x460)))
    if letter.isalpha()
]


class TextEncoder:
    """Tokenizer wrapper with two fast paths, each enabled only if it reproduces the tokenizer's IDs on probe inputs.

    If the tokenizer splits on whitespace and discards it, each distinct word is encoded once and cached. If it also
    normalises letters independently and splits off punctuation, plain words are passed directly to its model, which is
    four times faster.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, but by default the library starts a thread with its own heap for every machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._spell_letters()
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"([A-Za-z{letters}]*)([{re.escape(string.punctuation)}]*)"
        )
        self.by_word = self._drops_white_space()
        self.by_letter = self.by_word and self._rewrites_each_letter(letters)
        self._cache = WordCache(
            self._encode_words if self.by_letter else self._encode_each,
            pa.list_(pa.uint32()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without adding special tokens."""
        if not self.by_word:
            return pa.array(
                [self._encode_each([text])[0] for text in texts.to_pylist()],
                pa.list_(pa.uint32()),
            )
        words, offsets = split_words(texts)
        return concat_lists(self._cache.lookup(words), offsets)

    def _spell_letters(self) -> dict[int, str]:
        """Map code points to their normalised, pre-tokenized form, for letters that yield exactly one pre-token."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        by_letter = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in _LETTERS
        }
        return {
            ord(letter): pre_tokens[0][0]
            for letter, pre_tokens in by_letter.items()
            if len(pre_tokens) == 1
        }

    def _drops_white_space(self) -> bool:
        return all(
            self._encode_each([space.join(("", *pair, ""))])
            == [list(chain(*self._encode_each(list(pair))))]
            for space in string.whitespace
            for pair in product(_PROBE_WORDS, repeat=2)
        )

    def _rewrites_each_letter(self, letters: str) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if not set(string.ascii_letters) <= set(letters) or any(
            map(self._plain_word.fullmatch, added_tokens)
        ):
            return False
        probes = [
            letters,
            *(f"The{char}{char}" for char in letters + string.punctuation),
            *_PROBE_WORDS,
        ]
        return self._encode_words(probes) == self._encode_each(probes)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        encode_letters = cache(
            lambda letters: (
                [token.id for token in tokenize(letters.translate(char_map))]
                if letters
                else []
            )
        )
        encode_suffix = cache(lambda punctuation: self._encode_each([punctuation])[0])
        matches = list(map(self._plain_word.fullmatch, words))
        fallback_ids = iter(
            self._encode_each(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        return [
            (
                encode_letters(match[1]) + encode_suffix(match[2])
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
