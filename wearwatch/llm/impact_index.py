"""An inverted index whose posting lists are sorted by impact, the document-dependent factor of a BM25 score.

Documents are partitioned into segments of bounded size, each with its own posting lists. This spreads high-frequency
terms across all tasks and allows the index to be built without a shuffle.

The index is a single table. A row with a non-null ``term`` holds that term's posting list for one ``segment``: its
``size`` and packed ``postings``. Each segment also has one row with a null term that holds the document ``keys``, which
postings reference by position.
"""

import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from wearwatch.llm.batches import (
    sizes_to_offsets,
    cache_per_worker,
    split_words,
    use_small_batches,
    sanitize_text,
)
from wearwatch.sources.scratch import materialize

POSTING_DTYPE = np.dtype([("holder", "<i4"), ("impact", "<i4")])
# Impacts depend on corpus totals, so the first pass stores term frequencies and document lengths to compute them later.
_TERM_COUNT_DTYPE = np.dtype(
    [("holder", "<i4"), ("frequency", "<i4"), ("length", "<i4")]
)
_POSTING_LIST_SCHEMA = "segment bigint, term string, size bigint, postings binary"

# Flush a segment once it reaches this many postings, to bound the memory of the tasks that build or search it.
_SEGMENT_POSTINGS = 2**20

# UTF-8 byte lookup table: non-alphanumeric ASCII becomes a space (the term delimiter), and A-Z is lowercased.
_BYTE_FOLDING_TABLE = np.frombuffer(
    bytes(
        code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
    ).lower(),
    "u1",
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` in tenths, ``b`` in percent. Integer scores keep ties independent of summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"need k1_tenths of 0 or more and b_percent from 0 to 100; got {self}"
            )

    def impacts(
        self,
        frequencies: np.ndarray,
        doc_lengths: np.ndarray,
        n_documents: int,
        n_terms: int,
    ) -> np.ndarray:
        """Compute ``frequency / (frequency + k1 * (1 - b + b * length / mean length))`` in millionths."""
        encoded_lengths = pa.array(doc_lengths).dictionary_encode()
        b = self.b_percent
        # Use Python integers, since length * n_documents may overflow int64.
        length_norms = np.array(
            [
                100 - b + b * length * n_documents // n_terms
                for length in encoded_lengths.dictionary.to_pylist()
            ]
        )
        frequencies = frequencies.astype(np.int64)
        return (
            10**9
            * frequencies
            // (
                1000 * frequencies
                + self.k1_tenths * length_norms[encoded_lengths.indices.to_numpy()]
            )
        )


def idf_weight(doc_frequency: int, n_documents: int) -> int:
    """Return a term's inverse document frequency in thousandths."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_frequency + 1)))


def build_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    vocabulary: Collection[str] | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
    segment_documents: int = 2**15,
) -> DataFrame:
    """Build an inverted index over the full text of each document. Save it as Parquet to reuse it across searches.

    A term is a run of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. If ``vocabulary`` is given,
    it is broadcast and only its terms get posting lists, but all terms still count towards document length.
    Rows without terms, such as those with null or empty text, are skipped. Every other row is indexed as a document,
    even if its key is null or duplicated. Extra columns are ignored.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(
        col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    get_vocabulary = (
        None
        if vocabulary is None
        else cache_per_worker(spark, pa.array, list(vocabulary), pa.string())
    )
    schema = f"{_POSTING_LIST_SCHEMA}, keys array<{texts.schema['key'].dataType.simpleString()}>"
    term_counts = materialize(
        texts.mapInArrow(
            partial(_count_terms, get_vocabulary, segment_documents), schema
        )
    )
    segments = term_counts.filter("term IS NULL")
    totals = tuple(segments.agg(F.sum(size("keys")), F.sum("size")).first())
    posting_lists = term_counts.filter("term IS NOT NULL").drop("keys")
    sorted_lists = posting_lists.mapInArrow(
        partial(_sort_by_impact, scoring, totals), _POSTING_LIST_SCHEMA
    )
    return sorted_lists.unionByName(
        segments.select("segment", "keys"), allowMissingColumns=True
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of terms and each text's offsets into it. Texts must not be null."""
    _, offsets, content = texts.buffers()
    folded = pa.py_buffer(_BYTE_FOLDING_TABLE[np.frombuffer(content or b"", "u1")])
    return split_words(
        pa.Array.from_buffers(
            texts.type, len(texts), [None, offsets, folded], 0, texts.offset
        )
    )


def unpack_postings(postings: pa.Array, dtype: np.dtype = POSTING_DTYPE) -> np.ndarray:
    """Deserialize packed posting lists into one concatenated array."""
    return np.frombuffer(b"".join(postings.to_pylist()), dtype)


def _pack_postings(postings: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = (sizes_to_offsets(sizes) * postings.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(postings)]
    )


def _count_terms(
    wanted: Callable[[], pa.Array] | None,
    segment_documents: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    segment = _SegmentBuilder(wanted() if wanted else None)
    for batch in batches:
        for start in range(0, len(batch), segment_documents):
            segment.add(*batch.slice(start, segment_documents).columns)
            if (
                segment.n_documents >= segment_documents
                or segment.n_postings >= _SEGMENT_POSTINGS
            ):
                yield segment.rows(next(segment_ids))
                segment = _SegmentBuilder(segment.vocabulary)
    if segment.n_documents:
        yield segment.rows(next(segment_ids))


class _SegmentBuilder:
    """Accumulates the document keys and term counts for one index segment."""

    def __init__(self, vocabulary: pa.Array | None):
        self.vocabulary = vocabulary
        self.n_documents = 0
        self.n_postings = 0
        self._n_terms = 0
        self._keys, self._terms, self._counts = [], [], []

    def add(self, keys: pa.Array, texts: pa.Array) -> None:
        tokens, offsets = split_terms(texts.cast(pa.string()))
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        doc_lengths = np.diff(offsets)[nonempty_indices]
        doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
        encoded_tokens = tokens.dictionary_encode()
        terms = encoded_tokens.dictionary
        term_ids = encoded_tokens.indices.to_numpy()
        if self.vocabulary is not None:
            in_vocabulary = pc.is_in(terms, self.vocabulary).to_numpy(
                zero_copy_only=False
            )
            token_indices = np.flatnonzero(in_vocabulary[term_ids])
            terms = terms.filter(in_vocabulary)
            term_ids = (np.cumsum(in_vocabulary) - 1)[term_ids[token_indices]]
            doc_indices = doc_indices[token_indices]
        term_doc_pairs, frequencies = np.unique(
            term_ids.astype(np.int64) << 32 | doc_indices, return_counts=True
        )
        doc_indices = term_doc_pairs & 0xFFFFFFFF
        self._keys.append(keys.take(nonempty_indices))
        self._terms.append(
            pa.DictionaryArray.from_arrays(
                (term_doc_pairs >> 32).astype(np.int32), terms
            )
        )
        self._counts.append(
            np.rec.fromarrays(
                [self.n_documents + doc_indices, frequencies, doc_lengths[doc_indices]],
                _TERM_COUNT_DTYPE,
            )
        )
        self.n_documents += len(doc_lengths)
        self.n_postings += len(term_doc_pairs)
        self._n_terms += len(tokens)

    def rows(self, segment_id: int) -> pa.RecordBatch:
        """Return one row per posting list, then the keys row, whose ``size`` is the segment's total token count."""
        terms = pa.chunked_array(self._terms).unify_dictionaries().combine_chunks()
        term_ids = terms.indices.to_numpy()
        n_lists = len(terms.dictionary)
        keys = pa.concat_arrays(self._keys)
        sizes = np.bincount(term_ids, minlength=n_lists + 1)
        columns = {
            "segment": np.full(n_lists + 1, segment_id),
            "term": pa.concat_arrays([terms.dictionary, pa.nulls(1, pa.string())]),
            "size": np.append(sizes[:-1], self._n_terms),
            "postings": _pack_postings(
                np.concatenate(self._counts)[np.argsort(term_ids, kind="stable")], sizes
            ),
            "keys": pa.ListArray.from_arrays(
                np.append(np.zeros_like(sizes), len(keys)), keys
            ),
        }
        return pa.record_batch(columns)


def _sort_by_impact(
    scoring: Bm25, totals: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_counts = unpack_postings(batch["postings"], _TERM_COUNT_DTYPE)
        sizes = batch["size"].to_numpy()
        impacts = scoring.impacts(
            term_counts["frequency"], term_counts["length"], *totals
        )
        order = np.argsort((np.repeat(np.arange(len(batch)), sizes) << 32) - impacts)
        postings = np.rec.fromarrays(
            [term_counts["holder"][order], impacts[order]], POSTING_DTYPE
        )
        yield batch.drop_columns("postings").append_column(
            "postings", _pack_postings(postings, sizes)
        )
