"""Exact top-k search with no random access (NRA; Fagin, Lotem and Naor, "Optimal Aggregation Algorithms", 2001).

Only the posting lists of query terms are shuffled, partitioned by segment. Each task searches its segments in sequence
and carries each query's k-th score forward as a threshold, so later segments terminate earlier. The per-task results
are merged in two stages.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    row_number,
    size,
    spark_partition_id,
)

from wearwatch.functions.columns import project, summarise
from wearwatch.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    expand_ranges,
    use_small_batches,
)
from wearwatch.llm.impact_index import (
    Bm25,
    build_index,
    split_terms,
    idf_weight,
    unpack_postings,
)
from wearwatch.operators.joins import shuffle_partitions
from wearwatch.operators.series import choose_layout, running_sum
from wearwatch.sources.scratch import materialize

# Size limit of a query block, covering the queries and one task's results for them.
BLOCK_BYTES = 2**24
_BYTES_PER_ENTRY = 32
# Postings read from each list in the first round. The read size quadruples every round.
_INITIAL_READ_SIZE = 64
# Maximum number of tasks whose results are merged by a single task.
_MERGE_WIDTH = 256
_RESULT_SORT_KEYS = [
    ("query_no", "ascending"),
    ("score", "descending"),
    ("key", "ascending"),
]


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    key: str = "doc_id",
    query_key: str = "item_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build a temporary index and search it, reading the texts once. See ``build_index`` and ``search_index``.

    If the queries fit in one block, only their terms are indexed.
    """
    blocks = _split_query_blocks(queries, k, query_key, text_col, block_bytes)
    vocabulary = (
        _distinct_terms(blocks[0]).toArrow()["term"].to_pylist()
        if len(blocks) == 1
        else None
    )
    index = materialize(build_index(docs, scoring, vocabulary, key, text_col))
    return _search(index, blocks, k).toDF(query_key, "rank", key, "score")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 50,
    key: str = "doc_id",
    query_key: str = "item_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive ``score`` from a stored ``build_index`` result.

    The score is the sum of weight times impact over the query's distinct terms. ``rank`` starts at 1, ties are broken
    by ascending key with nulls last, and duplicate rows are ranked separately. Rows of ``queries`` that share a key,
    including null, form one query. A query with no indexed terms returns no rows, and the result is empty if either
    input is. Extra columns are ignored. Any number of queries is supported: they are broadcast in blocks of
    ``block_bytes``.
    """
    blocks = _split_query_blocks(queries, k, query_key, text_col, block_bytes)
    return _search(index, blocks, k).toDF(query_key, "rank", key, "score")


def top_k_in_segment(
    postings: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
    n_docs: int,
    k: int,
    min_score: int = 1,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run NRA on the posting lists ``postings[start:end]`` of a segment with ``n_docs`` documents.

    Returns the documents that reach both ``min_score`` and the k-th best score (including ties), their scores, and the
    number of postings read. A document's lower bound is the sum of its weighted impacts read so far. Its upper bound
    adds the next weighted impact of every list in which it has not been seen. Lists are read sequentially until the
    two bounds are equal for every remaining candidate.
    """
    lower_bounds = np.zeros(n_docs, np.int64)
    cursors = starts
    reads = []
    is_active = np.ones(len(starts), bool)
    read_size = _INITIAL_READ_SIZE
    while True:
        read_counts = np.minimum(ends - cursors, read_size) * is_active
        chunk, list_ids = postings[expand_ranges(cursors, read_counts)], np.repeat(
            np.arange(len(starts)), read_counts
        )
        doc_ids = chunk["holder"].astype(np.intp)
        np.add.at(lower_bounds, doc_ids, chunk["impact"] * weights[list_ids])
        cursors = cursors + read_counts
        read_size = 4 * read_size
        reads.append((doc_ids, list_ids))

        frontier = (
            postings["impact"][np.minimum(cursors, ends - 1)]
            * weights
            * (cursors < ends)
        )
        upper_bounds = lower_bounds + frontier.sum()
        for doc_ids, list_ids in reads:
            np.subtract.at(upper_bounds, doc_ids, frontier[list_ids])
        eligible_scores = lower_bounds[lower_bounds >= min_score]
        is_candidate = upper_bounds >= (
            np.partition(eligible_scores, -k)[-k]
            if len(eligible_scores) >= k
            else min_score
        )
        n_seen = sum(
            np.bincount(list_ids[is_candidate[doc_ids]], minlength=len(starts))
            for doc_ids, list_ids in reads
        )
        is_active = (frontier > 0) & (n_seen < np.count_nonzero(is_candidate))
        if not is_active.any():
            return (
                np.flatnonzero(is_candidate),
                lower_bounds[is_candidate],
                int((cursors - starts).sum()),
            )


def _split_query_blocks(
    queries: DataFrame, k: int, key: str, text_col: str, block_bytes: int
) -> list[DataFrame]:
    """Split queries into blocks of ``item`` and distinct ``terms``, exceeding ``block_bytes`` by at most one query."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        terms, offsets = split_terms(texts)
        return [pa.ListArray.from_arrays(offsets, terms)]

    spark = queries.sparkSession
    tokenized = apply_text_udf(spark, text_col, tokenize, "terms array<string>")
    query_terms = queries.select(
        col(key).alias("item"), explode(tokenized["terms"]).alias("term")
    )
    size_expr = f"aggregate(terms, {k * _BYTES_PER_ENTRY}L, (size, term) -> size + octet_length(term) + {_BYTES_PER_ENTRY})"
    items = materialize(
        summarise(query_terms, ["item"], {"terms": "collect_set(term)"}).withColumn(
            "size", expr(size_expr)
        )
    )
    n_items, n_bytes = items.agg(count("*"), F.sum("size")).first()
    if (n_bytes or 0) <= block_bytes:
        return [items.drop("size")]
    with_offsets = choose_layout(spark, n_items).scan(
        items, [], ["item"], {"end": running_sum("size")}
    )
    with_blocks = materialize(
        project(
            with_offsets, ["item", "terms"], {"block": f"(end - 1) div {block_bytes}"}
        ),
        ["block"],
    )
    block_ids = (row.block for row in with_blocks.select("block").distinct().collect())
    return [
        with_blocks.filter(col("block") == block_id).drop("block")
        for block_id in block_ids
    ]


def _distinct_terms(block: DataFrame) -> DataFrame:
    return block.select(explode("terms").alias("term")).distinct()


def _search(index: DataFrame, blocks: list[DataFrame], k: int) -> DataFrame:
    use_small_batches(index.sparkSession)
    (n_documents,) = index.filter("term IS NULL").agg(F.sum(size("keys"))).first()
    hits = reduce(
        DataFrame.union,
        (_search_block(index, block, k, n_documents) for block in blocks),
    )
    sort_order = desc("score"), asc_nulls_last("key")
    for partition_cols in (["item", "lane"], ["item"]):
        hits = hits.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_order)),
        )
        hits = hits.filter(col("rank") <= k)
    return hits.select("item", "rank", "key", "score")


def _search_block(
    index: DataFrame, block: DataFrame, k: int, n_documents: int
) -> DataFrame:
    """Return each task's top-k hits for a block of queries."""
    spark = index.sparkSession
    posting_lists = index.join(broadcast(_distinct_terms(block)), "term", "left_semi")
    weights = {
        term: idf_weight(doc_freq, n_documents)
        for term, doc_freq in posting_lists.groupBy("term").sum("size").collect()
    }
    shared = spark.sparkContext.broadcast((block.toArrow(), weights))
    partitioned = posting_lists.unionByName(index.filter("term IS NULL")).repartition(
        shuffle_partitions(spark), "segment"
    )
    schema = (
        block.select("item")
        .schema.add("key", index.schema["keys"].dataType.elementType)
        .add("score", "long")
    )
    task_hits = partitioned.sortWithinPartitions("segment").mapInArrow(
        partial(_search_segments, shared, k), schema.toNullable()
    )
    hits = materialize(
        task_hits.withColumn("lane", floor(spark_partition_id() / _MERGE_WIDTH))
    )
    shared.unpersist()
    return hits


def _search_segments(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries, weight_by_term = shared.value
    terms = pc.list_flatten(queries["terms"])
    offsets = sizes_to_offsets(pc.list_value_length(queries["terms"]).to_numpy())
    weights = np.array(
        [weight_by_term.get(term, 0) for term in terms.to_pylist()], np.int64
    )
    top_hits = []
    min_scores = np.ones(len(queries), np.int64)
    for segment in _iter_segments(batches):
        keys = pc.list_flatten(segment["keys"])
        posting_lists = segment.filter(pc.field("term").is_valid())
        postings = unpack_postings(posting_lists["postings"])
        list_offsets = sizes_to_offsets(posting_lists["size"].to_numpy())
        list_ids = (
            pc.index_in(terms, posting_lists["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        for query_no, (start, end) in enumerate(pairwise(offsets)):
            matched = start + np.flatnonzero(
                (list_ids[start:end] >= 0) & (weights[start:end] > 0)
            )
            starts = list_offsets[list_ids[matched]]
            ends = list_offsets[list_ids[matched] + 1]
            doc_ids, scores, _ = top_k_in_segment(
                postings,
                starts,
                ends,
                weights[matched],
                len(keys),
                k,
                min_scores[query_no],
            )
            if len(doc_ids):
                hits = pa.table(
                    [np.full_like(scores, query_no), scores, keys.take(doc_ids)],
                    list(dict(_RESULT_SORT_KEYS)),
                )
                top_hits.append(
                    hits.sort_by(_RESULT_SORT_KEYS).take(np.arange(k))
                    if len(hits) > k
                    else hits
                )
        if top_hits:
            top_hits = [_keep_top_k(pa.concat_tables(top_hits), k, min_scores)]
    for hits in top_hits:
        items = queries["item"].take(hits["query_no"])
        yield from pa.table(
            {"item": items, "key": hits["key"], "score": hits["score"]}
        ).to_batches()


def _keep_top_k(hits: pa.Table, k: int, min_scores: np.ndarray) -> pa.Table:
    """Return each query's top ``k`` hits and raise ``min_scores`` in place to the k-th score, where there is one."""
    ranked = hits.sort_by(_RESULT_SORT_KEYS)
    query_nos = ranked["query_no"].to_numpy()
    ranks = np.arange(1, len(ranked) + 1) - np.searchsorted(query_nos, query_nos)
    min_scores[query_nos[ranks == k]] = ranked["score"].to_numpy()[ranks == k]
    return ranked.filter(ranks <= k)


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per segment. The input batches must be sorted by segment."""
    buffer = []
    for batch in batches:
        _, starts = np.unique(batch["segment"].to_numpy(), return_index=True)
        for start, end in pairwise([*starts, len(batch)]):
            if buffer and buffer[0]["segment"][0] != batch["segment"][start]:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
    if buffer:
        yield pa.Table.from_batches(buffer)
