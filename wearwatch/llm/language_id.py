"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wearwatch.llm.batches import (
    cache_per_worker,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from wearwatch.llm.sampling import sample_per_class
from wearwatch.operators.joins import attach

UNDETERMINED = "und"

# Runs longer than 32 characters, e.g. in scripts without spaces, are split into multiple words.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,31}"
_MAX_MODEL_BYTES = 2**27
# Compress in chunks of this size; otherwise a long text would act as its own dictionary.
_CHUNK_BYTES = 1024
# zstandard ignores small gains and skips matching in the last bytes. Padding makes it work on very short inputs.
_PADDING = bytes(32)
_COMPRESSION_LEVEL = 6
# Texts are bucketed by the bit length of their byte count. Texts of a full chunk or more share the last bucket.
_N_LENGTH_BUCKETS = _CHUNK_BYTES.bit_length() + 1
# Cost of rejecting a text in a known language, relative to accepting one in an unseen language.
_FALSE_REJECTION_COST = 10


@dataclass(frozen=True)
class LanguageModel:
    """Per-language zstandard raw-content dictionaries (most frequent language first) and acceptance thresholds.

    The best dictionary must save at least ``min_margin`` of the runner-up's compressed size. It must also save at least
    ``min_savings`` (per length bucket) of the no-dictionary baseline, which distinguishes an unseen language from a
    mixture of known ones.
    """

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.01
    min_savings: Sequence[float] = (0.0,) * _N_LENGTH_BUCKETS


def train_languages(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    max_examples: int = 2000,
    dictionary_bytes: int = 2**16,
    max_held_out: int = 100,
) -> LanguageModel:
    """Build a dictionary for each language from its words with the highest document frequency.

    The most frequent words go last, where match offsets are smallest. Training samples up to ``max_examples`` distinct,
    untruncated texts per language. Every fifth text, up to ``max_held_out``, is held out to fit the savings thresholds.
    Rows with no language or no letters contribute nothing, and duplicates count once. Raises ``ValueError`` if there
    are more languages than fit in the 128 MiB total dictionary budget.
    """
    labelled = docs.select(col(lang).alias("lang"), sanitize_text(text).alias("text"))
    sample = sample_per_class(labelled, "lang", max_examples).withColumn(
        "draw", xxhash64("text")
    )
    row_num = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    is_held_out = ((row_num % 5 == 0) & (row_num <= 5 * max_held_out)).alias("is_trial")
    sample = attach(
        sample, sample.select("lang", "draw", is_held_out), ["lang", "draw"]
    )
    train_df = sample.filter("NOT is_trial")
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    counts = (
        train_df.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    with_offsets = counts.withColumn(
        "end", F.sum(octet_length("word") + 1).over(frequency_window)
    )
    content = array_join(
        sort_array(collect_list(struct("end", "word")), asc=False)["word"], " "
    )
    max_langs = _MAX_MODEL_BYTES // dictionary_bytes
    dict_df = (
        with_offsets.filter(col("end") <= dictionary_bytes)
        .groupBy("lang")
        .agg(content.alias("content"))
    )
    rows = (
        dict_df.join(labelled.groupBy("lang").count(), "lang")
        .orderBy(desc("count"), "lang")
        .take(max_langs + 1)
    )
    if len(rows) > max_langs:
        raise ValueError(f"more than {max_langs} languages need smaller dictionaries")
    dictionaries = {row.lang: f" {row.content} ".encode() for row in rows}
    return LanguageModel(
        dictionaries,
        min_savings=_fit_savings_thresholds(sample.filter("is_trial"), dictionaries),
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return the language prediction as a struct column; see ``identify_languages`` for its fields."""
    classifier = cache_per_worker(
        spark,
        _Classifier,
        dict(model.dictionaries),
        model.min_margin,
        model.min_savings,
    )

    def classify_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(classifier().classify, texts.to_pylist())))

    return apply_text_udf(
        spark, text, classify_batch, "lang_pred string, score double, rejected boolean"
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the language whose dictionary best compresses the text's words), ``score`` and ``rejected``.

    The score is the margin: the fraction of the runner-up's compressed size saved by the best dictionary. A text is
    rejected if it misses either model threshold, e.g. for a tie, an unseen language or random letters. Ties go to the
    more frequent language, and a single-language model is compared with the no-dictionary baseline. If the text is null
    or has no letters, or the model has no languages, the result is ``und`` with score 0 and is rejected.

    Every row, including duplicates and very long texts, is classified independently and in full, without a shuffle.
    Existing columns are preserved unless an output column has the same name.
    """
    return with_struct_fields(docs, predict_language(docs.sparkSession, model, text))


def _fit_savings_thresholds(
    held_out: DataFrame, dictionaries: dict[str, bytes]
) -> tuple[float, ...]:
    """Fit a threshold per length bucket that separates the best savings with and without a text's own language."""
    classifier = cache_per_worker(held_out.sparkSession, _Classifier, dictionaries)

    def score_segments(texts: pa.Array) -> list[list]:
        return [list(map(classifier().savings_of_cuts, texts.to_pylist()))]

    schema = "cuts array<struct<size: int, savings: map<string, double>>>"
    segment_scores = apply_text_udf(
        held_out.sparkSession, "text", score_segments, schema
    )
    segments = held_out.select("lang", segment_scores.alias("tried")).select(
        "lang", inline("tried.cuts")
    )
    unseen_savings_sql = "coalesce(array_max(map_values(map_filter(savings, (name, _) -> name != lang))), 0)"
    savings = (
        segments.selectExpr(
            "size", "array_max(map_values(savings))", unseen_savings_sql
        )
        .dropna()
        .toArrow()
    )
    bucket_ids, known, unseen = (column.to_numpy() for column in savings.columns)
    if not len(buckets := np.unique(bucket_ids)):
        return LanguageModel.min_savings
    thresholds = [
        _find_best_threshold(known[bucket_ids == bucket], unseen[bucket_ids == bucket])
        for bucket in buckets
    ]
    return tuple(
        np.interp(
            np.arange(_N_LENGTH_BUCKETS), buckets, thresholds, left=0, right=0
        ).tolist()
    )


def _find_best_threshold(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Return the cutoff with the lowest misclassification cost, a third of the way between two adjacent values."""
    values = np.unique([*positives, *negatives])
    cutoffs = np.append(min(values[0], 0), values[:-1] + np.diff(values) / 3)
    false_rejections, true_rejections = (
        np.searchsorted(np.sort(scores), cutoffs) for scores in (positives, negatives)
    )
    return cutoffs[
        np.argmin(_FALSE_REJECTION_COST * false_rejections - true_rejections)
    ]


class _Classifier:
    def __init__(
        self,
        dictionaries: dict[str, bytes],
        min_margin: float = 0,
        min_savings: Sequence[float] = (),
    ):
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._plain = _build_compressor(b"")
        self._min_margin = min_margin
        self._min_savings = min_savings
        self._words = regex.compile(_WORD_PATTERN).findall

    def classify(self, text: str) -> tuple[str, float, bool]:
        if not (words := self._words(text.lower())) or not self._compressors:
            return UNDETERMINED, 0.0, True
        length_bucket, baseline, sizes = self._measure(words)
        lang = min(sizes, key=sizes.get)
        best_size = sizes.pop(lang)
        margin = max(1 - best_size / min(sizes.values(), default=baseline), 0.0)
        return (
            lang,
            margin,
            margin < self._min_margin
            or 1 - best_size / baseline < self._min_savings[length_bucket],
        )

    def savings_of_cuts(self, text: str) -> list[tuple[int, dict[str, float]]]:
        """Return the length bucket and per-language savings for consecutive segments of 1, 2, 4, ... words."""
        words = self._words(text.lower())
        stats = (
            self._measure(words[2**step - 1 : 2 ** (step + 1) - 1])
            for step in range(len(words).bit_length())
        )
        return [
            (bucket, {lang: 1 - size / base for lang, size in sizes.items()})
            for bucket, base, sizes in stats
        ]

    def _measure(self, words: list[str]) -> tuple[int, int, dict[str, int]]:
        """Return the length bucket, the no-dictionary baseline size and the compressed size for each language."""
        data = f" {' '.join(words)} ".encode()
        chunks = [
            data[offset : offset + _CHUNK_BYTES] + _PADDING
            for offset in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = {
            lang: _size(compressor, chunks)
            for lang, compressor in self._compressors.items()
        }
        return (
            min(len(data), _CHUNK_BYTES).bit_length(),
            _size(self._plain, chunks),
            sizes,
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=2**16,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _size(compressor: zstandard.ZstdCompressor, chunks: list[bytes]) -> int:
    return sum(len(compressor.compress(chunk)) for chunk in chunks)
