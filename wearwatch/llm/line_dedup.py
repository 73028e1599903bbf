"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and cookie notices.

A single scan computes the SHA-256 digests of each document's lines. Bloom filters then discard lines that occur only
once, so only duplicate candidates are shuffled to compute exact counts and first occurrences. The texts themselves are
shuffled at most once, in the join with the line numbers to drop.
"""

import hashlib
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    inline,
    size,
    struct,
    xxhash64,
)

from wearwatch.functions.columns import summarise
from wearwatch.llm.batches import sizes_to_offsets, apply_text_udf, sanitize_text
from wearwatch.llm.repeat_filter import find_duplicate_candidates
from wearwatch.operators.joins import attach
from wearwatch.sources.scratch import materialize


@dataclass(frozen=True)
class LineRule:
    """Criteria for dropping duplicate lines.

    A line is dropped if its dedup key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. The dedup key is the line with ASCII whitespace trimmed and ASCII letters lowercased. With
    ``keep_first``, each key's first occurrence in the document with the lowest id is retained.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.min_chars < 0:
            raise ValueError(
                f"need min_documents of 2 or more and min_chars of 0 or more; got {self}"
            )


def drop_repeated_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``kept_text`` (retained lines joined by newlines), ``n_lines`` and ``dropped_lines`` (zero-based indices).

    A null or empty text counts as one empty line. Texts and lines are never truncated. Every row counts as a document,
    even with a null or duplicate key. Null keys sort first, and rows with the same key and text get the same result.
    Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    candidates, duplicates = _find_repeated_lines(docs, rule, key, text)
    matched = attach(
        candidates,
        duplicates.select("digest", *(["first"] if rule.keep_first else [])),
        ["digest"],
    )
    drop_sql = (
        "IF(document = first.document, slice(places, 2, size(places)), places)"
        if rule.keep_first
        else "places"
    )
    to_drop = summarise(
        matched,
        ["document"],
        {"places": f"sort_array(flatten(collect_set({drop_sql})))"},
    )

    key_col, drop_col, lines_col = (f"_{uuid.uuid4().hex}" for _ in range(3))
    joined = attach(
        docs.withColumn(key_col, _document_key(key, text)),
        to_drop.toDF(key_col, drop_col),
        [key_col],
        "left",
    )
    split = joined.withColumns(
        {
            lines_col: F.split(sanitize_text(text), "\n"),
            drop_col: coalesce(drop_col, array()),
        }
    )
    retained = expr(
        f"transform(array_except(sequence(0, size({lines_col}) - 1), {drop_col}), place -> {lines_col}[place])"
    )
    output_cols = {
        "kept_text": array_join(retained, "\n"),
        "n_lines": size(lines_col).cast("bigint"),
    }
    return split.withColumns(output_cols | {"dropped_lines": col(drop_col)}).drop(
        key_col, drop_col, lines_col
    )


def repeated_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``digest``, ``n_documents``, and the first document and ``line_no`` for each dedup key the rule drops."""
    _, duplicates = _find_repeated_lines(docs, rule, key, text)
    return duplicates.select(
        "digest", "n_documents", col("first.document.id").alias(key), "first.line_no"
    )


def _document_key(key: str, text: str) -> Column:
    """Build a composite join key that distinguishes texts with the same id. The struct makes the join null-safe."""
    return struct(col(key).alias("id"), xxhash64(col(text)).alias("content"))


def _find_repeated_lines(
    docs: DataFrame, rule: LineRule, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates (one row per ``document`` and ``digest``) and the digests that meet ``min_documents``."""
    schema = "keys array<struct<digest: binary, places: array<int>>>"
    line_hashes = apply_text_udf(
        docs.sparkSession, text, partial(_hash_lines, min_chars=rule.min_chars), schema
    )
    hashed = docs.select(
        _document_key(key, text).alias("document"), line_hashes.alias("found")
    )
    candidates = materialize(
        find_duplicate_candidates(
            materialize(hashed.select("document", inline("found.keys"))), "digest"
        )
    )
    aggs = {
        "n_documents": "count(*)",
        "first": "min(struct(document, places[0] AS line_no))",
    }
    return candidates, summarise(candidates, ["digest"], aggs).filter(
        col("n_documents") >= rule.min_documents
    )


def _hash_lines(texts: pa.Array, min_chars: int) -> list[pa.Array]:
    """For each text, return the digest and line numbers of every distinct dedup key that meets ``min_chars``."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    doc_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
    encoded_keys = keys.take(eligible_indices).cast(pa.binary()).dictionary_encode()
    digests = pa.array(
        [hashlib.sha256(key).digest() for key in encoded_keys.dictionary.to_pylist()],
        pa.binary(),
    )

    pairs = doc_indices.astype(np.int64) << 32 | encoded_keys.indices.to_numpy()
    order = np.argsort(pairs, kind="stable")
    pairs, counts = np.unique(pairs, return_counts=True)
    line_nos = (eligible_indices - lines.offsets.to_numpy()[doc_indices]).astype(
        np.int32
    )
    fields = [
        digests.take(pairs & 0xFFFFFFFF),
        pa.ListArray.from_arrays(sizes_to_offsets(counts), line_nos[order]),
    ]
    doc_offsets = sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    return [
        pa.ListArray.from_arrays(
            doc_offsets, pa.StructArray.from_arrays(fields, ["digest", "places"])
        )
    ]
