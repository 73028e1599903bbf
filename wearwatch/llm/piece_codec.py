"""Encode and decode text with a SentencePiece BPE model.

Each word is split into characters. A priority queue holds the adjacent pairs that form a vocabulary piece, highest
score first and leftmost on ties. The top pair is merged, and the new pairs it forms with its neighbours are enqueued.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from wearwatch.llm.batches import cache_per_worker, apply_text_udf, with_struct_fields
from wearwatch.llm.vocabulary import PieceVocabulary
from wearwatch.llm.word_cache import LOOKUP_BYTES, WordCache, concat_lists
from wearwatch.sources.folders import read_bytes

# Appending this protobuf record to a model disables its normaliser: normalizer_spec {precompiled_charsmap: "",
# add_dummy_prefix: false, remove_extra_whitespaces: false}.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Words with more characters than this are merged using packed arrays and validated in batches of this many symbols.
_LONG_WORD_THRESHOLD = 4096


class UnsupportedModelError(ValueError):
    """The model has no byte fallback, or the sentencepiece library encodes a word differently from our BPE merges."""


def encode_pieces(
    docs: DataFrame, model_path: str, text: str = "text", decode: bool = False
) -> DataFrame:
    """Add ``ids``, each full text's token ids without BOS or EOS, and optionally ``decoded``, the round-tripped text.

    Every distinct word is validated against the sentencepiece library, batch by batch, and a mismatch fails the job.
    Null or empty text has no ids and decodes to an empty string. Rows, including duplicates, are encoded independently
    without a shuffle, and other columns pass through unless an output column replaces them. A word of any length is
    encoded exactly, using about 40 bytes per character; the library uses about 200 bytes per id to decode.
    """
    codec = cache_per_worker(
        docs.sparkSession, PieceCodec, read_bytes(docs.sparkSession, model_path)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec().encode(texts)
        return [ids, codec().decode(ids)] if decode else [ids]

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_struct_fields(
        docs,
        apply_text_udf(docs.sparkSession, text, encode_batch, schema, LOOKUP_BYTES),
    )


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text for each list of token ids. Null lists are treated as empty; null ids are skipped."""
    codec = cache_per_worker(
        df.sparkSession, PieceCodec, read_bytes(df.sparkSession, model_path)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec().decode, batches)

    non_null_ids = coalesce(array_compact(ids), F.array()).cast("array<int>")
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(non_null_ids))


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder."""

    def __init__(self, model: bytes):
        self._vocabulary = vocabulary = PieceVocabulary(model)
        if not vocabulary.has_bytes:
            raise UnsupportedModelError(
                "the model can't spell unknown characters in bytes"
            )
        score_ranks = {
            score: rank
            for rank, score in enumerate(
                sorted(set(vocabulary.scores.values()), reverse=True)
            )
        }
        self._ranks = {
            piece: score_ranks[score] for piece, score in vocabulary.scores.items()
        }
        self._checker = SentencePieceProcessor(model_proto=model + _NO_NORMALISER)
        self._cache = WordCache(self._encode_words, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, offsets = self._vocabulary.pre_tokens(texts)
        return concat_lists(self._cache.lookup(words), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            [
                self._vocabulary.library.decode(row.values.to_numpy().tolist())
                for row in ids
            ],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        short_words = [word for word in words if len(word) <= _LONG_WORD_THRESHOLD]
        encoded = iter(
            self._checked(
                short_words,
                [self._ids(merge_symbols(word, self._ranks)) for word in short_words],
            )
        )
        return [
            (
                next(encoded)
                if len(word) <= _LONG_WORD_THRESHOLD
                else self._encode_long(word)
            )
            for word in words
        ]

    def _encode_long(self, word: str) -> list[int]:
        """Encode a long word, validating it in overlapping batches.

        Batches overlap because the encoding is correct if every adjacent symbol pair is the encoding of its own text.
        """
        ids, overlap = [], ()
        for symbols in batched(merge_symbols(word, self._ranks), _LONG_WORD_THRESHOLD):
            self._checked(["".join(overlap + symbols)], [self._ids(overlap + symbols)])
            ids += self._ids(symbols)
            overlap = symbols[-1:]
        return ids

    def _checked(self, words: list[str], encoded: list[list[int]]) -> list[list[int]]:
        for word, actual, expected in zip(
            words, encoded, self._checker.encode(words, num_threads=1)
        ):
            if actual != expected:
                raise UnsupportedModelError(
                    f"merging gives {actual[:20]} for {word[:40]!r}, the library {expected[:20]}"
                )
        return encoded

    def _ids(self, symbols: Iterable[str]) -> list[int]:
        """Map symbols to token ids, using byte fallback for out-of-vocabulary characters."""
        piece_ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids
        ids = []
        for symbol in symbols:
            if symbol in piece_ids:
                ids.append(piece_ids[symbol])
            else:
                ids.extend(byte_ids[byte] for byte in symbol.encode())
        return ids


def merge_symbols(word: str, ranks: dict[str, int]) -> Iterable[str]:
    """Apply BPE merges, lowest rank first, until no adjacent pair forms a piece, and return the resulting symbols."""
    size = len(word)
    pairs = (
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    )
    if size <= _LONG_WORD_THRESHOLD:
        queue = sorted(pairs)
        make_array = list
        push = heappush
        pop = heappop
    else:
        queue = _PackedMergeQueue(pairs)
        make_array = partial(array, "i")
        push = _PackedMergeQueue.push
        pop = _PackedMergeQueue.pop
    # Symbols are indexed by start offset. An end of -1 marks a symbol that was merged into its left neighbour.
    ends = make_array(range(1, size + 2))
    prev_starts = make_array(range(-1, size))
    ends[size] = -1
    while queue:
        _, start, end = pop(queue)
        middle = ends[start]
        if ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            push(queue, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            push(queue, (rank, start, ends[end]))
    symbols = (word[start:end] for start, end in enumerate(ends) if end > 0)
    return list(symbols) if size <= _LONG_WORD_THRESHOLD else symbols


class _PackedMergeQueue:
    """Priority queue of ``(rank, start, end)`` that packs each entry into 8 bytes of a per-rank array.

    An array is sorted when its rank becomes current. The few pairs pushed later at that rank or lower go to a heap.
    """

    def __init__(self, pairs: Iterable[tuple[int, int, int]]):
        self._waiting = defaultdict(partial(array, "q"))
        self._rank = -1
        self._current = array("q")
        self._urgent = []
        for pair in pairs:
            self.push(pair)

    def __bool__(self) -> bool:
        return bool(self._current or self._urgent or self._waiting)

    def push(self, pair: tuple[int, int, int]) -> None:
        rank, start, end = pair
        if rank <= self._rank:
            heappush(self._urgent, pair)
        else:
            self._waiting[rank].append(start << 32 | end)

    def pop(self) -> tuple[int, int, int]:
        if not (self._current or self._urgent):
            self._rank = min(self._waiting)
            self._current = self._waiting.pop(self._rank)
            np.frombuffer(self._current, np.int64).sort()
            self._current.reverse()
        if self._current:
            pair = (self._rank, *divmod(self._current[-1], 2**32))
            if not self._urgent or pair < self._urgent[0]:
                self._current.pop()
                return pair
        return heappop(self._urgent)
