"""A weighted term lexicon and a single-pass multi-pattern matcher."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick

from wearwatch.llm.folding import fold_words

STEM_WILDCARD = "*"

# Common abusive English terms by severity. Used as the default lexicon and as the seed for training.
_ABUSIVE_TERMS_BY_WEIGHT = {
    60.0: "asshole*, bastard*, bitch*, cunt*, dickhead*, fuck off, fuck you, go to hell, kill yourself, motherfuck*",
    40.0: "cretin*, dumbass*, fuck*, idiot*, imbecile*, jackass*, moron*, retard, scum, scumbag*, shut up, slut, whore",
    20.0: "clown, crap, disgusting, dumb, fool, jerk, loser*, pathetic, shit, stupid*, trash, ugly, worthless",
}
SEED_WEIGHTS = {
    term: weight
    for weight, terms in _ABUSIVE_TERMS_BY_WEIGHT.items()
    for term in terms.split(", ")
}

# Allowlist of harmless phrases that contain one of the terms above.
EXCEPTIONS = (
    "april fool",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb terminal",
    "flame retard",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "ugly duckling",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases. A trailing ``*`` matches any suffix.

    A text's log-odds are ``bias + sum(matched weights) / (n_words + padding) ** length_power``.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -3.0
    padding: int = 50
    length_power: float = 0.5

    def length_norm(self, n_words: int) -> float:
        """Return the length normalization divisor. Padding keeps one word from dominating a very short text."""
        return (n_words + self.padding) ** self.length_power


class Matcher:
    """Matches normalized terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        patterns = {_term_pattern(term): term for term in terms} | dict.fromkeys(
            map(_term_pattern, exceptions)
        )
        # Normalization maps the digit "1" to "i", but it can also stand for "l".
        variants = {
            pattern.replace("l", "i"): term for pattern, term in patterns.items()
        } | patterns
        self._automaton = ahocorasick.Automaton()
        for pattern, term in variants.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[Counter[str], int]:
        """Return the count of each term outside exception phrases, and the total word count."""
        words = fold_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = sorted(
            (end - length, term is not None, end, term)
            for end, (length, term) in matches
        )
        term_counts: Counter[str] = Counter()
        exception_end = -1
        for _, is_term, end, term in spans:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_counts[term] += 1
        return term_counts, len(words)


def _term_pattern(term: str) -> str:
    """Normalize a term and add spaces as word boundaries. Wildcard terms get no trailing space."""
    return f" {' '.join(fold_words(term))}{'' if term.endswith(STEM_WILDCARD) else ' '}"
