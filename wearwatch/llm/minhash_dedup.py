"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Two signatures that differ in fewer than ``chunks * (chunk_errors + 1)`` positions have a chunk with at most
``chunk_errors`` mismatches (the pigeonhole principle; Norouzi, Punjani and Fleet, 2012). Each chunk is therefore
indexed once per combination of omitted positions (a *probe*), so every such pair shares a bucket for some probe.

Buckets are never expanded into all pairs. Each member is first compared with its bucket's pivot, which connects a
cluster of near-duplicates in linear time. After that, only members of different components need to be compared. This
runs in bounded-size tiles, which emit only enough edges to connect similar texts rather than every matching pair.

Texts that share a template create hot buckets without being similar. In those buckets, the shingles unique to each
text are counted first, and a pair is skipped if both texts have too many to reach the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from wearwatch.functions.columns import summarise
from wearwatch.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from wearwatch.llm.components import (
    DisjointSets,
    add_edges,
    connected_components,
    relabel,
)
from wearwatch.llm.literals import literal_records
from wearwatch.llm.tiles import into_tiles
from wearwatch.operators.joins import Lookup, attach, salted_join, shuffle_partitions
from wearwatch.sources.scratch import materialize

# Target number of shingles per block, and the minimum weight of one text in shingles.
_BLOCK_SHINGLES, _TEXT_SHINGLES = 250_000, 1000
# With at least this many active members, counting a bucket's shingles is cheaper than comparing all pairs.
_HOT_BUCKET_SIZE = 100
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MEMBER_COLUMNS = ("on_left", "component", "n_shingles", "signature")


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Texts match if their ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    The search finds all pairs whose signatures are within a Hamming distance of ``max_distance``. With the defaults,
    recall is 99.99% for pairs at exactly 80% similarity, and only one in thirty million is missed at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 24
    chunk_size: int = 6
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if self.bits not in (8, 16, 32) or not 0 <= self.chunk_errors < self.chunk_size:
            raise ValueError(
                "a value has 8, 16 or 32 bits, and a probe must keep some of its chunk"
            )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def probes(self) -> np.ndarray:
        """The signature positions that each probe uses."""
        positions = list(
            combinations(range(self.chunk_size), self.chunk_size - self.chunk_errors)
        )
        return np.concatenate(
            [
                np.array(positions) + chunk * self.chunk_size
                for chunk in range(self.chunks)
            ]
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = (
            xxh3_64_intdigest(str(i).encode())
            for i in range(self.chunks * self.chunk_size)
        )
        return np.fromiter(seeds, np.uint64).astype(np.uint32)[:, None] | 1

    def shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        """Lowercase A-Z, split on ASCII whitespace and return word shingles. Too few words give one shorter shingle."""
        words = text.lower().split()
        return zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not (width := min(self.shingle_words, len(word_hashes))):
            return word_hashes
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for i in range(width):
            hashes = (
                hashes ^ (hashes >> 29) ^ word_hashes[i : i + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketch(self, text: bytes) -> tuple[int, bytes | None]:
        """Return the distinct shingle count and the signature: the lowest ``bits`` of each hash function's minimum."""
        if not len(hashes := (self.hashes(text) >> 32).astype(np.uint32)):
            return 0, None
        minima = [
            (self._multipliers * hashes[i : i + 1024]).min(axis=1)
            for i in range(0, len(hashes), 1024)
        ]
        return (
            len(hashes),
            np.min(minima, axis=0).astype(f"<u{self.bits // 8}").tobytes(),
        )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document: its integer key, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    The component id is the smallest key in the connected component, and that document is kept. Every edge is verified
    on the full shingle sets. Null, empty or blank texts have no shingles and never match. Rows with a null key never
    match either: they are kept, with a null component. Rows with duplicate keys are each evaluated on their own text.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = docs.select(
        col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    rows = rows.withColumn("text_hash", _text_hash("text"))

    def sketch_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(minhash.sketch, texts.cast(pa.binary()).to_pylist())))

    sketched = with_struct_fields(
        rows,
        apply_text_udf(
            docs.sparkSession,
            "text",
            sketch_batch,
            "n_shingles bigint, signature binary",
        ),
    )
    sketches = materialize(sketched.drop("text"))
    # Collapse exact duplicates into a single node.
    by_text = sketches.filter("id IS NOT NULL AND n_shingles > 0").groupBy(
        "text_hash", "n_shingles", "signature"
    )
    distinct_texts = by_text.agg(F.min("id").alias("id"), count("*").alias("n_copies"))
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )
    nodes = nodes.withColumn("component", col("node"))
    labelled = relabel(
        nodes.drop("signature"), "component", _find_components(nodes, rows, minhash)
    )
    components = labelled.groupBy("component").agg(
        F.min("id").alias("first"), F.sum("n_copies").alias("size")
    )
    duplicates = attach(labelled, components.filter("size > 1"), ["component"]).select(
        "text_hash", "first"
    )
    component_id = expr("IF(id IS NULL, NULL, coalesce(first, id))")
    result_cols = component_id.alias("component_id"), component_id.eqNullSafe(
        col("id")
    ).alias("kept")
    joined = attach(sketches.drop("signature"), duplicates, ["text_hash"], "left")
    return joined.select(col("id").alias(key), "n_shingles", *result_cols, "text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns, deduplicated on key and text."""
    join_keys = ["id", "text_hash"]
    counts = (
        near_duplicates(docs, minhash, key, text)
        .withColumnRenamed(key, "id")
        .groupBy(*join_keys, "kept")
        .count()
    )
    duplicates = materialize(counts.filter("NOT kept OR count > 1"))
    rows = docs.select(
        struct("*").alias("row"),
        col(key).alias("id"),
        _text_hash(text).alias("text_hash"),
    )
    deduped = attach(rows, duplicates.select(*join_keys), join_keys, "left_anti")
    if not (repeated_keys := duplicates.filter("kept").select(*join_keys)).isEmpty():
        deduped = deduped.unionByName(
            attach(rows, repeated_keys, join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduped.select("row.*")


def _text_hash(text: str) -> Column:
    return unhex(sha2(sanitize_text(text), 256)).substr(1, 16)


def _find_components(nodes: DataFrame, rows: DataFrame, minhash: MinHash) -> DataFrame:
    members = materialize(_find_shared_buckets(nodes, minhash))
    candidate_nodes = materialize(nodes.join(members.select("node").distinct(), "node"))
    candidate_rows = attach(
        rows, candidate_nodes.select("id", "text_hash", "node"), ["id", "text_hash"]
    )
    texts = materialize(candidate_rows.select("node", "text").distinct())

    def find_verified_edges(entries: DataFrame) -> DataFrame:
        weight = greatest("n_shingles", lit(_TEXT_SHINGLES)) / _BLOCK_SHINGLES
        tiled = into_tiles(entries, ["probe", "bucket"], least(weight, lit(1)))
        tiles = tiled.groupBy("tile").agg(
            collect_list(struct("node", *_MEMBER_COLUMNS)).alias("members")
        )
        schema = tiles.select("tile", inline("members")).schema
        candidates = materialize(
            tiles.mapInArrow(partial(_find_candidates, minhash=minhash), schema)
        )
        with_texts = salted_join(candidates, texts, ["node"]).groupBy("tile")
        return with_texts.applyInArrow(
            lambda tile: _verify_candidates(tile, minhash), "a bigint, b bigint"
        )

    # Merge all buckets with the same pivot into a single bucket, in which only the pivot is active.
    pivot_buckets = members.selectExpr(
        "0 AS probe", "pivot AS bucket", "node", "node = pivot AS active"
    ).distinct()
    signatures = candidate_nodes.select("node", "component", "n_shingles", "signature")
    pivot_components = connected_components(
        find_verified_edges(materialize(pivot_buckets.join(signatures, "node")))
    )
    signatures = materialize(relabel(signatures, "component", pivot_components))
    unresolved = _prune_hot_buckets(
        materialize(_find_unresolved_members(members.drop("pivot"), signatures)),
        texts,
        minhash,
    )
    return add_edges(
        pivot_components, find_verified_edges(unresolved.join(signatures, "node"))
    )


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``probe``, ``bucket`` and ``pivot`` for each member of every bucket with more than one node."""
    (n_probes, n_positions), width = minhash.probes.shape, minhash.bits // 8
    position_cols = [f"at_{i}" for i in range(n_positions)]
    schema = ", ".join(f"{name} int" for name in ("probe", *position_cols))
    probes = literal_records(
        [
            (probe, *pos)
            for probe, pos in enumerate((minhash.probes * width + 1).tolist())
        ],
        schema,
    )
    probe_hash = xxhash64(
        *(expr(f"substring(signature, {name}, {width})") for name in position_cols)
    )
    # Pack the probe into the low bits of the bucket id to keep rows narrow in the largest shuffle.
    probe_mask = 2 ** n_probes.bit_length() - 1
    bucket = probe_hash.bitwiseAND(~probe_mask).bitwiseOR(col("probe")).alias("bucket")
    # Each node explodes into one row per probe, so partitions must be smaller than a scan would produce.
    repartitioned = nodes.select("node", "signature").repartition(
        shuffle_partitions(nodes.sparkSession), "node"
    )
    entries = repartitioned.select("*", inline(probes)).select(bucket, "node")
    aggregates = (
        F.min("node").alias("pivot"),
        F.max("node").alias("last"),
        count("*").alias("count"),
    )
    shared = materialize(entries.groupBy("bucket").agg(*aggregates).filter("count > 1"))
    # Most shared buckets have two nodes, already given by min and max. Only larger ones need a join to get members.
    pairs = shared.filter("count = 2").select(
        "bucket", explode(array("pivot", "last")).alias("node"), "pivot"
    )
    larger = Lookup(shared.filter("count > 2").select("bucket", "pivot")).join_to(
        entries, ["bucket"], counts=shared
    )
    return pairs.unionByName(larger).withColumn(
        "probe", col("bucket").bitwiseAND(probe_mask).cast("int")
    )


def _find_unresolved_members(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the members of buckets that still span several components. Those outside the largest are ``active``."""
    labelled = members.join(signatures.select("node", "component"), "node")
    sizes = labelled.groupBy("probe", "bucket", "component").count()
    largest = max_by("component", struct("count", "component")).alias("largest")
    unresolved = (
        sizes.groupBy("probe", "bucket")
        .agg(largest, count("*").alias("n_parts"))
        .filter("n_parts > 1")
    )
    entries = attach(labelled, unresolved.drop("n_parts"), ["probe", "bucket"])
    return entries.select(
        *members.columns, expr("component != largest").alias("active")
    )


def _prune_hot_buckets(
    entries: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """In hot buckets, mark only texts with few unique shingles as ``active``, if that reduces the active count.

    Shingles unique to one text add to a union but never to an intersection. In a matching pair, the text with fewer
    unique shingles would also reach the threshold against a copy with those replaced by as many different ones. So
    every edge has at least one endpoint that passes this test.
    """
    hot_buckets = Lookup(
        entries.filter("active")
        .groupBy("bucket")
        .count()
        .filter(col("count") >= _HOT_BUCKET_SIZE)
    )
    if hot_buckets.table.isEmpty():
        return entries
    hot_entries = hot_buckets.join_to(entries, ["bucket"])
    hot_texts = texts.join(hot_entries.select("node").distinct(), "node")
    counts_schema = "shingle bigint, node bigint, size bigint, count bigint"
    counts = hot_texts.mapInArrow(
        partial(_count_shingles, minhash=minhash), counts_schema
    )
    doc_freqs = summarise(
        counts,
        ["shingle"],
        {"node": "min(node)", "size": "min(size)", "n_holders": "sum(count)"},
    )
    unique_counts = doc_freqs.filter("n_holders = 1").groupBy("node", "size").count()
    distinctive = unique_counts.filter(
        f"100 * (size - count) < {minhash.percent} * (size + count)"
    )
    flagged = attach(
        entries,
        distinctive.selectExpr("node", "true AS is_distinctive"),
        ["node"],
        "left",
    )
    stats = summarise(
        flagged,
        ["bucket"],
        {"is_calmer": "count_if(is_distinctive IS NULL) < count_if(active)"},
    )
    joined = attach(
        flagged,
        hot_buckets.join_to(stats.filter("is_calmer"), ["bucket"], "left_semi"),
        ["bucket"],
        "left",
    )
    return joined.withColumn(
        "active", expr("IF(is_calmer, is_distinctive IS NULL, active)")
    ).select(*entries.columns)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles with their document ``count``, one containing node and its shingle set size.

    This partial aggregation emits a shingle shared by near-duplicates once per batch instead of once per text.
    """
    for batch in filter(len, batches):
        hashes = [
            minhash.hashes(text).view(np.int64)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        sizes = np.fromiter(map(len, hashes), np.int64)
        shingles, first_indices, counts = np.unique(
            np.concatenate(hashes), return_index=True, return_counts=True
        )
        row_indices = np.searchsorted(np.cumsum(sizes), first_indices, "right")
        nodes = batch["node"].take(row_indices)
        yield pa.record_batch(
            {
                "shingle": shingles,
                "node": nodes,
                "size": sizes[row_indices],
                "count": counts,
            }
        )


def _find_candidates(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the members that belong to a candidate pair in their tile. Only these need to be joined to their texts."""
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        fields, is_candidate = _member_arrays(members, minhash), np.zeros(
            len(members), bool
        )
        offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        for tile, start, end in zip(batch["tile"].to_pylist(), offsets, offsets[1:]):
            for indices in _find_candidate_pairs(
                tile, *(field[start:end] for field in fields), minhash
            ):
                is_candidate[start + indices] = True
        tiles = batch["tile"].take(np.repeat(np.arange(len(batch)), np.diff(offsets)))
        yield members.add_column(0, "tile", tiles).filter(is_candidate)


def _verify_candidates(members: pa.Table, minhash: MinHash) -> pa.Table:
    """Check exact Jaccard similarity and return spanning edges for a tile's matches, skipping connected pairs."""
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    shingles = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in minhash.shingles(text)
        }
        for text in members["text"].cast(pa.binary()).to_pylist()
    ]
    left, right = _find_candidate_pairs(
        members["tile"][0].as_py(), *_member_arrays(members, minhash), minhash
    )
    component = members["component"].to_pylist()
    union_find = DisjointSets()
    for i, j in zip(left.tolist(), right.tolist()):
        if union_find.find(component[i]) != union_find.find(component[j]):
            n_shared = len(shingles[i] & shingles[j])
            if 100 * n_shared >= minhash.percent * (
                len(shingles[i]) + len(shingles[j]) - n_shared
            ):
                union_find.unite(component[i], component[j])
    return pa.Table.from_batches([union_find.links()])


def _member_arrays(
    members: pa.Table | pa.RecordBatch, minhash: MinHash
) -> list[np.ndarray]:
    *fields, signatures = (
        members[name].to_numpy(zero_copy_only=False) for name in _MEMBER_COLUMNS
    )
    values = np.frombuffer(b"".join(signatures), f"<u{minhash.bits // 8}")
    return [*fields, values.reshape(-1, minhash.chunks * minhash.chunk_size)]


def _find_candidate_pairs(
    tile: dict,
    on_left: np.ndarray,
    component: np.ndarray,
    sizes: np.ndarray,
    signatures: np.ndarray,
    minhash: MinHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's cross-component pairs that pass the set size and Hamming distance filters.

    A pair that shares several buckets is handled only in the bucket of its first matching probe.
    """
    left = np.flatnonzero(on_left)
    right = left if tile["left"] == tile["right"] else np.flatnonzero(~on_left)
    min_sizes = np.minimum.outer(sizes[left], sizes[right])
    max_sizes = np.maximum.outer(sizes[left], sizes[right])
    is_eligible = (component[left, None] != component[right]) & (
        100 * min_sizes >= minhash.percent * max_sizes
    )
    rows, columns = np.nonzero(np.triu(is_eligible) if right is left else is_eligible)
    mismatches = signatures[left[rows]] != signatures[right[columns]]
    is_candidate = mismatches.sum(axis=1) <= minhash.max_distance
    if tile["probe"] > 0 and is_candidate.any():
        is_candidate[is_candidate] = (
            mismatches[is_candidate][:, minhash.probes[: tile["probe"]]]
            .any(axis=2)
            .all(axis=1)
        )
    return left[rows[is_candidate]], right[columns[is_candidate]]
