"""Token counting under a unigram model without materializing the tokens.

The best segmentation of a pre-token's first n characters is independent of the characters that follow. A batch's
distinct pre-tokens are therefore inserted into a trie, where each node's forward score and token count are computed
once and reused by all words with that prefix.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.batches import (
    cache_per_worker,
    apply_text_udf,
    segment_sums,
    with_struct_fields,
)
from wearwatch.llm.vocabulary import PieceVocabulary
from wearwatch.llm.word_cache import LOOKUP_BYTES, WordCache
from wearwatch.sources.folders import read_bytes

# Scores are fixed-point integers (millionths of a nat), so sums and ties don't depend on the order of addition.
_SCORE_SCALE = 10**6
# As in SentencePiece, an out-of-vocabulary character scores this many nats below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10
# Limit the depth because each node uses a few hundred bytes and longer prefixes are rarely shared.
_TRIE_DEPTH = 64
_TERMINAL = pa.struct({"n_tokens": pa.int32(), "score": pa.int64()})


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_pretokens``, plus ``n_tokens`` and ``log_prob`` for the most likely segmentation of each full text.

    Pieces and scores come from a SentencePiece model; see ``log_probabilities``. Ties are broken by fewest tokens.
    Null or empty texts yield zeros. Every row, including duplicates, is counted independently without a shuffle.
    Existing columns are preserved unless an added column has the same name. Pre-tokens of any length are counted
    exactly, using a small multiple of their size in memory.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _TokenCounter, read_bytes(docs.sparkSession, model_path)
    )
    schema = "n_pretokens bigint, n_tokens bigint, log_prob double"
    counts = apply_text_udf(
        docs.sparkSession,
        text_col,
        lambda texts: get_counter().count(texts),
        schema,
        LOOKUP_BYTES,
    )
    return with_struct_fields(docs, counts)


def token_totals(token_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate document and token counts by group, such as source or language, for planning a training mixture."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


def log_probabilities(scores: Mapping[str, float]) -> dict[str, float]:
    """Return unigram scores unchanged, or convert a BPE model's integer ranks to log-probabilities by Zipf's law."""
    if not all(score.is_integer() for score in scores.values()):
        return dict(scores)
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


class UnigramModel:
    """A unigram model of pieces and their log-probabilities.

    An out-of-vocabulary character counts as one token, or one per byte with byte fallback (``has_bytes``).
    """

    def __init__(self, log_probs: Mapping[str, float], has_bytes: bool):
        # Index every suffix of every piece, so the backward search from an end position can stop at the first miss.
        self._scores = {
            piece[start:]: -math.inf
            for piece in log_probs
            for start in range(1, len(piece))
        }
        self._scores |= {
            piece: round(log_prob * _SCORE_SCALE)
            for piece, log_prob in log_probs.items()
        }
        self._characters = {
            piece: self._scores[piece] for piece in log_probs if len(piece) == 1
        }
        self._unknown = round(
            (min(log_probs.values()) - _UNKNOWN_PENALTY) * _SCORE_SCALE
        )
        self._has_bytes = has_bytes
        self._longest = max(map(len, log_probs))

    def terminals(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Insert the words into a shared trie and return the token count and score at each word's terminal node.

        Beyond the maximum trie depth, nodes are not shared and only those within one maximum piece length are retained.
        """
        root = (0, 0, {})
        results = []
        for word in words:
            node, path = root, [root]
            for character in word[:_TRIE_DEPTH]:
                children = node[2]
                node = children.get(character)
                if node is None:
                    node = children[character] = self._new_node(word, path)
                path.append(node)
            for end in range(_TRIE_DEPTH + 1, len(word) + 1):
                del path[: -self._longest]
                path.append(node := self._new_node(word[end - len(path) : end], path))
            results.append(node[:2])
        return results

    def _new_node(self, word: str, path: list[tuple]) -> tuple[int, int, dict]:
        """Build the node (token count, forward score, children) that extends ``path`` by one character."""
        end = len(path)
        last_char = word[end - 1]
        count, best_score, _ = path[-1]
        if last_char in self._characters:
            count = count + 1
            best_score = best_score + self._characters[last_char]
        else:
            count = count + (len(last_char.encode()) if self._has_bytes else 1)
            best_score = best_score + self._unknown
        for start in range(end - 2, -1, -1):
            score = self._scores.get(word[start:end])
            if score is None:
                break
            prefix_count, prefix_score, _ = path[start]
            score += prefix_score
            if score > best_score or (score == best_score and prefix_count < count):
                count, best_score = prefix_count + 1, score
        return count, best_score, {}


class _TokenCounter:
    def __init__(self, model_bytes: bytes):
        self._vocabulary = vocabulary = PieceVocabulary(model_bytes)
        unigram_model = UnigramModel(
            log_probabilities(vocabulary.scores), vocabulary.has_bytes
        )
        self._cache = WordCache(unigram_model.terminals, _TERMINAL)

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = self._vocabulary.pre_tokens(texts)
        counts, scores = (
            segment_sums(field.to_numpy(), offsets)
            for field in self._cache.lookup(words).flatten()
        )
        return [np.diff(offsets), counts, scores / _SCORE_SCALE]
