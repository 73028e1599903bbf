"""Turn raw documents into packed training sequences: toxicity and language filters, near-deduplication, packing.

Each stage takes the session, the previous stage's output, and the input table directory. The three filters preserve
their input schema, regardless of column names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm import jobs
from wearwatch.llm.language_id import predict_language
from wearwatch.llm.minhash_dedup import drop_near_duplicates
from wearwatch.llm.toxicity import THRESHOLD, toxicity_column
from wearwatch.sources.scratch import materialize_and_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the ``labels`` table.

    Null and empty texts are kept. Texts are scored without truncation, and duplicate rows are kept or dropped together.
    """
    return docs.filter(
        toxicity_column(spark, jobs.train_toxicity_lexicon(docs, sf_dir))["score"]
        < THRESHOLD
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a confident language prediction, regardless of their ``lang`` value.

    Texts without letters, including null and empty ones, are dropped. Texts are compressed without truncation, and
    duplicate rows are kept or dropped together.
    """
    return docs.filter(
        ~predict_language(spark, jobs.train_language_id_model(docs))["rejected"]
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Null and empty texts never match and are kept. Texts are compared without truncation. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per document piece.

    A null or empty text becomes a single end token, texts longer than a sequence are split, and duplicate rows are
    each packed.
    """
    return jobs.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's intermediate tables and input are deleted when it finishes, so at most two copies of the corpus exist.
    """
    return _apply_stages(spark, STAGES, jobs.read_documents(spark, sf_dir), sf_dir)


def _apply_stages(
    spark: SparkSession, stages: list, docs: DataFrame, sf_dir: str
) -> DataFrame:
    *upstream, (_, stage) = stages
    return materialize_and_cleanup(
        lambda: stage(
            spark,
            _apply_stages(spark, upstream, docs, sf_dir) if upstream else docs,
            sf_dir,
        )
    )
