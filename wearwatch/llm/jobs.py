"""Jobs that run the operators on ``documents``, ``labels``, ``embeddings``, ``benchmark`` and ``conversations``.

Each job returns a compact report, usually one row per document, with long outputs replaced by hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from wearwatch.llm.conversation_repair import repair_conversations, repair_report
from wearwatch.llm.embedding_dedup import CellIndex, near_duplicate_vectors
from wearwatch.llm.language_id import LanguageModel, identify_languages, train_languages
from wearwatch.llm.lexicon import Lexicon
from wearwatch.llm.licenses import scan_licenses, train_license_model
from wearwatch.llm.line_dedup import drop_repeated_lines
from wearwatch.llm.minhash_dedup import MinHash, near_duplicates
from wearwatch.llm.packing import tokenize_and_chunk, pack_chunks
from wearwatch.llm.piece_codec import encode_pieces
from wearwatch.llm.ranked_search import search_documents
from wearwatch.llm.repetition import check_repetition
from wearwatch.llm.sampling import sample_per_class
from wearwatch.llm.sharding import assign_shards
from wearwatch.llm.token_counts import count_tokens
from wearwatch.llm.toxicity import score_toxicity, train_lexicon
from wearwatch.llm.vocabulary import resolve_tokenizer_file
from wearwatch.operators.joins import attach
from wearwatch.sources.folders import size_in_bytes
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import table_path

__all__ = [
    "embedding_duplicates",
    "text_duplicates",
    "toxicity_scores",
    "document_shards",
    "token_counts",
    "document_languages",
    "document_licenses",
    "packed_sequences",
    "piece_round_trip",
    "repetition_report",
    "shared_line_report",
    "benchmark_matches",
    "conversation_repairs",
]

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Typical Parquet row group size in bytes. A row group cannot be split across tasks.
_ROW_GROUP = 2**27


def embedding_duplicates(
    spark: SparkSession, data_dir: str, index: CellIndex = CellIndex(max_visits=3)
) -> DataFrame:
    """Group vectors with the same label and cosine similarity of at least 0.98, and mark one per group as kept.

    By default, each vector is compared in its home cell and the three nearest. With ``index.max_visits=None``,
    every edge is found.
    """
    return near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), 0.98, index, within="label"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 0.8, and mark one per group as kept."""
    return near_duplicates(_read_texts(spark, data_dir), MinHash(shingle_words=2)).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on labels from a two-thirds training split."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_lexicon(docs, data_dir)).withColumn(
        "held_out", _is_toxicity_holdout()
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        "predicted",
        "n_words",
        size("matches").alias("n_terms"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    summary_cols = (length(text_bytes).cast("bigint") + 1).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    sharded = assign_shards(
        materialize(_read_texts(spark, data_dir).select("doc_id", *summary_cols))
    )
    strategy_cols = {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    return sharded.withColumns(strategy_cols).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "home_shard",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model over the SentencePiece vocabulary."""
    return count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir)
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on a 75% training split."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    predictions = identify_languages(docs, train_language_id_model(docs)).withColumn(
        "held_out", _is_language_holdout()
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license family that each document declares, if any."""
    docs = _read_texts(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs)).withColumn(
        "families", array_join("families", ",")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as possible, and return each chunk's position."""
    return packing_layout(_read_texts(spark, data_dir), tokenizer_dir)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return hashes of the token IDs and decoded text."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and report whether it passes the quality rules."""
    metrics = check_repetition(_read_texts(spark, data_dir))
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return metrics.select(
        "doc_id", *base_cols, "kept", "longest_repeat", "covered_fraction"
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and return a hash of each document's remaining text."""
    cleaned = drop_repeated_lines(_read_texts(spark, data_dir))
    n_dropped = size("dropped_lines").cast("bigint")
    digest = sha2("kept_text", 256)
    return cleaned.select(
        "doc_id", "n_lines", n_dropped.alias("n_dropped"), digest.alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item, for contamination review."""
    return search_documents(
        _read_texts(spark, data_dir), _read_table(spark, data_dir, "benchmark"), k=50
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defects in each conversation, and return its minimum-cost repair with a hash of the result."""
    return repair_report(
        repair_conversations(_read_table(spark, data_dir, "conversations"))
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``. Repartition it if it is small and has few files, since a scan would leave most cores idle."""
    docs = _read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        len(docs.inputFiles()) < parallelism
        and size_in_bytes(spark, table_path(data_dir, "documents"))
        < parallelism * _ROW_GROUP
    )
    return docs.repartition(parallelism) if is_small else docs


def train_toxicity_lexicon(
    docs: DataFrame, data_dir: str, max_labels: int = 10_000
) -> Lexicon:
    """Train a lexicon on the documents labelled in ``data_dir``, excluding the holdout set.

    At most ``max_labels`` labels per class are joined to their texts, which avoids shuffling the corpus regardless of
    the size of the labels table.
    """
    labels = _read_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    sampled_labels = sample_per_class(
        labels.select("doc_id", "toxic"), "toxic", max_labels
    )
    return train_lexicon(
        materialize(attach(docs.select("doc_id", "text"), sampled_labels, ["doc_id"]))
    )


def train_language_id_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification dictionaries, excluding the holdout set."""
    return train_languages(docs.filter(~_is_language_holdout()))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the packed sequences, with its token IDs replaced by a checksum."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_toxicity_holdout() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")


def _is_language_holdout() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
