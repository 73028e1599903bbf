"""Text normalization for obfuscated spellings, such as homoglyphs and leetspeak, used to evade word filters."""

import re
import unicodedata

import regex

# Lowercase homoglyphs from Cyrillic, Greek and other scripts, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ո",
    "o": "оοօ",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
}
# Leetspeak digits and symbols, keyed by the letter they replace.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TO_LETTERS = {
    ord(symbol): letter
    for letter, symbols in _LEET_SUBSTITUTIONS.items()
    for symbol in symbols
}
_UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\xac\xae-\xff]")
_INVISIBLE_PATTERN = regex.compile(r"\p{Cf}+")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def fold_words(text: str) -> list[str]:
    """Split text into case-folded words, converting styled letters, homoglyphs and leetspeak to plain letters."""
    folded = unicodedata.normalize("NFKC", text).casefold()
    if _UNUSUAL_CHAR_PATTERN.search(folded):
        folded = _INVISIBLE_PATTERN.sub("", folded).translate(_TO_LATIN)
    return _WORD_PATTERN.findall(_LEET_PATTERN.sub(_decode_leet, folded))


def _decode_leet(run: re.Match) -> str:
    """Decode a run of leetspeak characters, preserving standalone numbers and exclamation marks at word boundaries."""
    symbols = run[0]
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    if follows_letter and precedes_letter:
        return symbols.translate(_LEET_TO_LETTERS)
    stripped = symbols.strip("!")
    if (follows_letter or precedes_letter) and (
        len(stripped) <= 2 or stripped.strip("$@")
    ):
        return symbols.replace(stripped, stripped.translate(_LEET_TO_LETTERS))
    return symbols
