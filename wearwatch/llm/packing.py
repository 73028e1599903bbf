"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The steps are ``tokenize_and_chunk``, ``pack_chunks`` and ``assemble_sequences``. The packing plan is built from the
length histogram alone, and each chunk is assigned a slot by its row number among chunks of the same length.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from wearwatch.llm.batches import sizes_to_offsets, cache_per_worker, apply_text_udf
from wearwatch.llm.numbering import number_rows_by_group
from wearwatch.llm.packing_plan import Plan, plan_sequences
from wearwatch.llm.text_encoder import TextEncoder
from wearwatch.llm.word_cache import LOOKUP_BYTES
from wearwatch.sources.folders import read_bytes
from wearwatch.sources.scratch import materialize

# The number of patterns grows quadratically with the sequence length, reaching 5.6 million at this limit.
_MAX_CAPACITY = 8192


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into chunks of ``capacity`` ids (the last may be shorter).

    Returns the key, ``piece`` (from 0), ``start``, ``length`` and ``ids``, packed as little-endian 32-bit integers.
    ``tokenizer_path`` points to a Hugging Face tokenizers file. Null or empty text gives one chunk with the EOS id.
    Rows with null or duplicate keys are processed like any other document, and extra columns are ignored.
    """
    encoder = cache_per_worker(
        docs.sparkSession,
        TextEncoder,
        read_bytes(docs.sparkSession, tokenizer_path).decode(),
    )

    def chunk_batch(texts: pa.Array) -> list[list]:
        documents = (
            np.append(row.values.to_numpy(), eos_id).astype("<u4")
            for row in encoder().encode(texts)
        )
        return [
            [
                [ids[i : i + capacity].tobytes() for i in range(0, len(ids), capacity)]
                for ids in documents
            ]
        ]

    encoded = apply_text_udf(
        docs.sparkSession, text, chunk_batch, "pieces array<binary>", LOOKUP_BYTES
    ).alias("encoded")
    chunks = docs.select(key, encoded).select(
        key, posexplode("encoded.pieces").alias("piece", "ids")
    )
    start = col("piece").cast("bigint") * capacity
    length = expr("length(ids) DIV 4")
    return chunks.select(
        key, "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    Packing uses only ``length``, which must be between 1 and ``capacity``. Other columns pass through unless an output
    column replaces them. Chunks of equal length are assigned slots in row hash order, and duplicate rows each get
    their own slot. Empty input returns no rows.
    """
    if not 1 <= capacity <= _MAX_CAPACITY:
        raise ValueError(f"sequences hold from 1 to {_MAX_CAPACITY} tokens")
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    staged = materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"), length.alias("n")
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in staged.groupBy("n").count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = chunks.sparkSession.sparkContext.broadcast(
        (sizes_to_offsets(histogram), *_compute_slots(plan_sequences(histogram)))
    )

    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        rank_offsets, first_ranks, first_sequences, offsets = slots.value
        ranks = rank_offsets[lengths.to_numpy()] + row_numbers.to_numpy()
        slot = np.searchsorted(first_ranks, ranks, "right") - 1
        fields = [first_sequences[slot] + ranks - first_ranks[slot], offsets[slot]]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    assignment = arrow_udf(assign_slots, "sequence_id bigint, offset bigint")(
        "n", "number"
    ).alias("placed")
    return (
        number_rows_by_group(staged, "n", "number")
        .select("row", assignment)
        .select("row.*", "placed.*")
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence: its ``ids``, plus the ``keys`` and ``lengths`` of its chunks for attention masks."""
    chunks = array_sort(collect_list(struct("offset", "length", key, "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    ).alias("ids")
    metadata_cols = col("pieces")[key].alias("keys"), col("pieces.length").alias(
        "lengths"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, *metadata_cols)
    )


def _compute_slots(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first chunk rank, first sequence id and offset of each pattern slot, sorted by chunk length."""
    slots = [
        (length, count, first_sequence, offset)
        for (pattern, count), first_sequence in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for length, offset in zip(pattern, accumulate(pattern, initial=0))
    ]
    _, counts, first_sequences, offsets = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return sizes_to_offsets(counts)[:-1], first_sequences, offsets
