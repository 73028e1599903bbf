"""Tests for the corpus jobs on the sample tables and for the pipeline on a synthetic corpus."""

import hashlib
import zlib
from collections import Counter
from functools import partial

import duckdb
import pytest

import corpus_pipeline
from tests.brute_force import read_table_rows
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples, run_jobs_concurrently
from wearwatch.llm import jobs, jobs_sql
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import create_small_dataframe

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
NON_DOCUMENT_JOBS = {
    "embedding_duplicates",
    "benchmark_matches",
    "conversation_repairs",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_jobs_concurrently(
        {name: partial(getattr(jobs, name), spark, sample_dir) for name in jobs.__all__}
    )


@pytest.fixture(scope="module")
def joined(results, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")
    }
    return lambda name: [
        docs_by_id[row["doc_id"]] | row for row in results[name].result().to_pylist()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "embedding_duplicates",
        "text_duplicates",
        "shared_line_report",
        "benchmark_matches",
    ],
)
def test_jobs_match_reference_sql(results, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            results[name].result(),
            connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table(),
        )


@pytest.mark.parametrize("name", sorted(set(jobs.__all__) - NON_DOCUMENT_JOBS))
def test_every_document_is_reported_once(joined, sample_dir, name):
    reported_ids = sorted(row["doc_id"] for row in joined(name) if not row.get("piece"))
    assert reported_ids == sorted(
        row["doc_id"] for row in read_table_rows(sample_dir, "documents")
    )


def test_every_conversation_is_reported_once(results, sample_dir):
    input_ids = {
        (row["conv_id"],) for row in read_table_rows(sample_dir, "conversations")
    }
    assert to_sorted_tuples(
        results["conversation_repairs"].result(), "conv_id"
    ) == sorted(input_ids)


def test_language_id_is_accurate_on_held_out_documents(joined):
    rows = joined("document_languages")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    match_counts = Counter(
        row["lang"] == row["lang_pred"] for row in rows if row["held_out"]
    )
    assert match_counts[True] >= 0.95 * match_counts.total()


def test_held_out_labels_do_not_affect_toxicity_scores(
    spark, results, sample_dir, tmp_path
):
    flip_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)), results["toxicity_scores"].result()
    )


def test_checksums_match_source_texts(joined):
    for row in joined("document_shards"):
        assert (row["size"], row["text_crc32"]) == (
            len(row["text"].encode()) + 1,
            zlib.crc32(row["text"].encode()),
        )
    for row in joined("piece_round_trip"):
        assert row["decoded_sha256"] == hashlib.sha256(row["text"].encode()).hexdigest()


def write_corpus(spark, output_dir, docs, labels):
    create_small_dataframe(spark, docs, DOCUMENTS).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    clean = [
        (generate_text(seed, 120, language), language)
        for seed in range(20)
        for language in SYLLABLES
    ]
    clean += [(LONG_TEXT, "north"), (generate_text("unlabelled", 90), None)]
    toxic = [
        (f"{generate_text(f'rude{seed}', 60)} zorbish grumph zorbish", "north")
        for seed in range(24)
    ]
    undetermined = [(None, None), ("", "north"), ("404 - 500", "south")]
    duplicates = [clean[0], (f"{clean[1][0]} more", clean[1][1])]
    groups = dict(zip((0, 100, 200, 300), (clean, toxic, undetermined, duplicates)))
    rows = [
        (key, *doc, None, None)
        for start_id, docs in groups.items()
        for key, doc in enumerate(docs, start_id)
    ]
    labels = [(key, int(key >= 100)) for key in (*range(40), *range(100, 115))] + [
        (41, None),
        (None, 1),
    ]
    data_dir = write_corpus(spark, tmp_path, [*rows, rows[5]], labels)

    docs = input_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    remaining_ids = Counter(to_sorted_tuples(docs, "doc_id"))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 124), range(200, 203), [5, 300, 301]]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= Counter((key,) for key in dropped_ids)
        assert (
            docs.dtypes == input_df.dtypes
            and Counter(to_sorted_tuples(docs, "doc_id")) == remaining_ids
        )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        corpus_pipeline.pack(spark, docs, data_dir),
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
