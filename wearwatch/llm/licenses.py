"""License notice detection with a trained paragraph classifier. Inference uses only Spark SQL functions.

A sparse multinomial logistic regression on word unigrams and bigrams separates the families in ``license_notices`` from
other licenses (``unknown``) and from ordinary text. A family is reported only if its calibrated probability is high
enough and a template matches: either one of its names in a grant or heading, or most of its standard notice. A weaker
template match is reported as ``unknown``, and a paragraph with no match is not treated as a notice.

Version numbers, articles and negated license clauses are ignored.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    exists,
    exp,
    explode,
    expr,
    format_string,
    get,
    lit,
    lower,
    map_from_entries,
    map_keys,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wearwatch.functions.columns import project, summarise
from wearwatch.llm.license_notices import (
    GRANTING_WORDS,
    NAMES,
    NO_LICENSE,
    UNKNOWN,
    sentence_templates,
    build_seed_examples,
)
from wearwatch.llm.literals import literal_records, literal_table
from wearwatch.llm.sampling import sample_per_class
from wearwatch.operators.joins import attach
from wearwatch.session import run_in_parallel
from wearwatch.sources.scratch import materialize

# Split only on line breaks that end a sentence or precede a blank line, so line-wrapped notices stay intact.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|\h*\r?\n)"
_WORD_PATTERN = r"cc0|\p{L}+"
_NEGATION_PATTERN = (
    r"(?:\bnot|\bnever|\bno longer|n['’]t)\s+(?:\p{L}+\s+){0,3}?(?:under|licen[cs]ed|covered|governed|subject)\b"
    r"(?:(?!\bbut\b)[^.,;]){0,200}(?![\p{L}\d])"
)
_IGNORED_WORDS = ("a", "an", "the", "v", "version")
# Paragraph boundary tokens, used to distinguish a heading from a passing mention.
_START, _END = "<", ">"
# Stop words. Every feature contains at least one word outside this set.
_FUNCTION_WORDS = frozenset(
    "< > and any are as at be been by can for has in into is it may more no not of on one or that this to was were "
    "with you".split()
)
_NOTICE_COLUMNS = ("paragraph_no", "family", "probability", "similarity")
_PROPRIETARY = "proprietary"
# Vote weight of an unknown or proprietary notice, relative to a named license in the same document.
_VAGUE_WEIGHT = 0.2
_EXAMPLES_PER_CLASS = 400
_N_CONTEXTS = 256
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenseModel:
    """Classifier ``intercepts`` and non-zero n-gram ``weights``, in ``classes`` order. The first class is no license.

    The last two fields are a calibration model's accuracy and mean top-class probability on held-out templates.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    temperature: float = 1.0
    min_probability: float = 0.6
    min_similarity: float = 0.7
    held_out_accuracy: float | None = None
    held_out_confidence: float | None = None

    @property
    def cue_words(self) -> list[str]:
        """Prefilter keywords. A paragraph with none of them has no feature favouring a license and can be skipped."""
        license_ngrams = (
            ngram for ngram, row in self.weights.items() if max(row) > row[0]
        )
        words = {
            word for ngram in license_ngrams for word in ngram.split()
        } - _FUNCTION_WORDS
        return sorted(words | {word.replace("licens", "licenc") for word in words})

    def may_be_notice(self, paragraph: str) -> Column:
        """Return whether the paragraph contains any of ``cue_words``."""
        raw_words = regexp_extract_all(lower(paragraph), lit(_WORD_PATTERN), 0)
        return exists(raw_words, lambda word: word.isin(self.cue_words))

    def scores(self, paragraph: str) -> Column:
        """Return the paragraph's logit for each class."""
        lookup = map_from_entries(
            literal_records(self.weights.items(), "gram string, weights array<double>")
        )
        features = array_intersect(map_keys(lookup), _ngrams(_words(paragraph)))
        return aggregate(
            features,
            lit(list(self.intercepts)),
            lambda acc, ngram: zip_with(acc, lookup[ngram], lambda a, b: a + b),
        )


def find_notices(
    docs: DataFrame, model: LicenseModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find the paragraphs that are license notices. Texts are scanned in full and are not shuffled.

    Returns the key, ``paragraph_no`` (zero-based), ``paragraph``, ``family``, the classifier's ``probability``, and
    ``similarity``, the largest fraction of any of the family's templates that the paragraph matches.
    """
    exploded = posexplode(split(text, _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph_no", "paragraph"
    )
    paragraphs = docs.select(col(key).alias("id"), exploded)
    candidates = paragraphs.filter(model.may_be_notice("paragraph"))
    # With where(), predicate pushdown would recompute the scores. Exploding a filtered array evaluates them once.
    probs = F.filter(
        array(_softmax(model.scores("paragraph"), lit(model.temperature))),
        lambda p: p[0] < 0.5,
    )
    notices = candidates.withColumn("odds", explode(probs)).withColumn(
        "odds", F.slice("odds", 2, len(model.classes))
    )
    predicted_family = lit(list(model.classes))[
        array_position("odds", array_max("odds"))
    ]
    predictions = notices.withColumns(
        {"family": predicted_family, "probability": array_max("odds")}
    )
    joined = predictions.join(broadcast(_load_templates(docs.sparkSession)), "family")
    is_confirmed = (col("probability") >= model.min_probability) & (
        col("similarity") >= model.min_similarity
    )
    matched = joined.withColumn(
        "similarity", _eval_once(_words("paragraph"), _template_similarity)
    ).filter("similarity > 0")
    return matched.select(
        col("id").alias(key),
        "paragraph_no",
        "paragraph",
        when(is_confirmed, col("family")).otherwise(UNKNOWN).alias("family"),
        "probability",
        "similarity",
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's key, ``license``, ``probability``, ``similarity``, ``families`` and ``n_notices``.

    The license is chosen by a weighted vote over the document's notices. Shorter notices and earlier families weigh
    more, because a full license text often mentions other licenses later on. Proprietary notices are ignored if a named
    license is present. ``probability`` and ``similarity`` are the maximums over the selected family's notices.

    A text with no notice, including a null or empty one, gets license ``none``, null metrics and no families. Rows with
    the same key, including a null key, each get the combined result for all their texts. Other columns are ignored.
    """
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct(key).alias("holder")
    in_generic = f"IN ('{UNKNOWN}', '{_PROPRIETARY}')"
    vote = expr(f"probability * IF(family {in_generic}, {_VAGUE_WEIGHT}, 1)") / sqrt(
        size(_words("paragraph"))
    )
    stats_sql = (
        "struct(min(paragraph_no) AS start, family AS license, sum(vote) AS votes, count(*) AS n_notices, "
        "max(probability) AS probability, max(similarity) AS similarity)"
    )
    notices = find_notices(docs, model, key, text).select(
        join_key, vote.alias("vote"), *_NOTICE_COLUMNS
    )
    family_stats = summarise(notices, ["holder", "family"], {"tally": stats_sql})
    doc_stats = summarise(
        family_stats, ["holder"], {"found": "array_sort(collect_list(tally))"}
    )
    filter_sql = f"filter(found, one -> one.license != '{_PROPRIETARY}' OR forall(found.license, name -> name {in_generic}))"
    summary_exprs = {
        "surest": "array_max(transform(found, (one, place) -> struct(one.votes / pow(place + 1, 2), one AS one))).one",
        "families": "array_sort(found.license)",
        "n_notices": "aggregate(found.n_notices, 0L, (total, more) -> total + more)",
    }
    summaries = project(
        project(doc_stats, ["holder"], {"found": filter_sql}), ["holder"], summary_exprs
    )
    return attach(docs.select(key, join_key), summaries, ["holder"], "left").select(
        key,
        coalesce("surest.license", lit(NO_LICENSE)).alias("license"),
        "surest.probability",
        "surest.similarity",
        coalesce("families", array()).alias("families"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
    )


def train_license_model(
    docs: DataFrame,
    text: str = "text",
    max_documents: int = 500,
    max_paragraphs: int = 4000,
) -> LicenseModel:
    """Train the classifier on augmented built-in notices, using corpus paragraphs as negative examples.

    Samples up to ``max_paragraphs`` paragraphs from up to ``max_documents`` texts; the corpus may be empty. A separate
    calibration model holds out every fourth template, and the temperature is chosen to minimize its held-out log loss.
    """
    spark = docs.sparkSession
    classes = list(
        dict.fromkeys(
            [NO_LICENSE, *(family for _, family, _, _ in build_seed_examples())]
        )
    )
    ngrams = (
        _load_seed_examples(spark)
        .select(explode(_ngrams(_words("notice"))))
        .distinct()
        .collect()
    )
    vocabulary = sorted(
        ngram for (ngram,) in ngrams if not _FUNCTION_WORDS.issuperset(ngram.split())
    )
    examples = _build_training_examples(
        _sample_negative_paragraphs(
            docs, text, vocabulary, max_documents, max_paragraphs
        )
    )
    label = array_position(lit(classes), col("family")) - 1
    labelled = materialize(
        examples.withColumns({"label": label, "grams": _ngrams(_words("paragraph"))})
    )
    is_held_out = expr("wording % 4 <=> 1")
    fit_tasks = (
        partial(_fit_classifier, df, classes, vocabulary)
        for df in (labelled, labelled.filter(~is_held_out))
    )
    model, calibration_model = run_in_parallel(spark, fit_tasks)

    scored = labelled.filter(is_held_out).select(
        "label", calibration_model.scores("paragraph").alias("scores")
    )
    temperature_grid = scored.withColumn("temperature", explode(lit(_TEMPERATURES)))
    metrics = {
        "loss": "avg(-ln(odds[label] + 1e-12))",
        "held_out_accuracy": "avg(int(odds[label] = array_max(odds)))",
        "held_out_confidence": "avg(array_max(odds))",
    }
    probs = temperature_grid.withColumn(
        "odds", _softmax(col("scores"), col("temperature"))
    )
    return replace(
        model,
        **summarise(probs, ["temperature"], metrics)
        .orderBy("loss")
        .drop("loss")
        .first()
        .asDict(),
    )


def _sample_negative_paragraphs(
    docs: DataFrame,
    text: str,
    vocabulary: Sequence[str],
    max_documents: int,
    max_paragraphs: int,
) -> DataFrame:
    """Sample paragraphs, excluding those with two or more vocabulary bigrams because they may be real notices."""
    texts = docs.select(col(text).alias("text")).withColumn(
        "has_text", when(col("text") != "", True)
    )
    sample = sample_per_class(texts, "has_text", max_documents)
    paragraphs = sample.select(
        explode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias("paragraph")
    ).distinct()
    matches = F.filter(
        _bigrams(_words("paragraph")), lambda bigram: bigram.isin(vocabulary)
    )
    return materialize(
        paragraphs.filter(size(matches) < 2)
        .orderBy(xxhash64("paragraph"))
        .limit(max_paragraphs)
    )


def _build_training_examples(negatives: DataFrame) -> DataFrame:
    """Oversample the seed examples to balance their categories, augment them, and add the negative examples.

    Augmentation applies word dropout to every copy and appends a negative paragraph to about half of them.
    """
    oversampled = _load_seed_examples(negatives.sparkSession).withColumn(
        "copy", explode(sequence(lit(1), "n_copies"))
    )
    hashed = oversampled.withColumn("draw", xxhash64("notice", "copy"))
    bucket = pmod(xxhash64("paragraph"), _N_CONTEXTS).alias("slot")
    contexts = negatives.groupBy(bucket).agg(F.min("paragraph").alias("context"))
    with_context = hashed.withColumn("slot", pmod("draw", 2 * _N_CONTEXTS)).join(
        contexts, "slot", "left"
    )
    # Keep capitalized words and grant words: dropping part of the name or the grant would change the example's class.
    keep_word_sql = f"word != lower(word) OR word IN {GRANTING_WORDS} OR xxhash64(draw, at) % 6 != 0"
    retained_words = expr(f"filter(split(notice, ' '), (word, at) -> {keep_word_sql})")
    # Authors often reserve all rights and then grant a license; the grant takes precedence.
    rights_prefix = when(
        (pmod("draw", 7) == 0) & (col("family") != NO_LICENSE), "All rights reserved."
    )
    paragraph = concat_ws(" ", rights_prefix, retained_words, "context").alias(
        "paragraph"
    )
    negative_examples = negatives.select(
        xxhash64("paragraph"), lit(NO_LICENSE), lit(None), "paragraph"
    )
    return with_context.select("draw", "family", "wording", paragraph).union(
        negative_examples
    )


def _fit_classifier(
    examples: DataFrame, classes: Sequence[str], vocabulary: Sequence[str]
) -> LicenseModel:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    # The training set is small and bounded. A single sorted partition makes the summation order deterministic.
    ordered = examples.coalesce(1).sortWithinPartitions("draw")
    estimator = LogisticRegression(
        regParam=2e-4,
        elasticNetParam=0.5,
        standardization=False,
        tol=1e-4,
        maxIter=10_000,
    )
    model = estimator.fit(vectorizer.transform(ordered))
    coefficients = model.coefficientMatrix.toArray().T.round(4).tolist()
    weights = {ngram: row for ngram, row in zip(vocabulary, coefficients) if any(row)}
    return LicenseModel(
        classes, model.interceptVector.toArray().round(4).tolist(), weights
    )


def _load_seed_examples(spark: SparkSession) -> DataFrame:
    """Return the seed examples, each with the number of copies needed to balance the categories."""
    counts = Counter(category for category, *_ in build_seed_examples())
    records = [
        (*row, math.ceil(_EXAMPLES_PER_CLASS / counts[category]))
        for category, *row in build_seed_examples()
    ]
    return literal_table(
        spark, records, "family string, wording int, notice string, n_copies int"
    )


def _load_templates(spark: SparkSession) -> DataFrame:
    """Return each family's ``names`` as word arrays and its ``sentences`` as arrays of informative bigrams."""
    records = [
        (family, name, None) for family, names in NAMES.items() for name in names
    ]
    records += [(family, None, sentence) for family, sentence in sentence_templates()]
    table = literal_table(spark, records, "family string, name string, sentence string")

    def has_content_word(bigram: Column) -> Column:
        return exists(split(bigram, " "), lambda word: ~word.isin(*_FUNCTION_WORDS))

    name, sentence = (
        F.filter(_words(text), lambda word: ~word.isin(_START, _END))
        for text in ("name", "sentence")
    )
    bigrams = array_distinct(F.filter(_bigrams(sentence), has_content_word))
    return table.groupBy("family").agg(
        collect_list(name).alias("names"), collect_list(bigrams).alias("sentences")
    )


def _template_similarity(words: Column) -> Column:
    """Return the highest matched fraction of any template. For a name, the grant context counts as one extra word."""

    def score_name(name: Column) -> Column:
        text = array_join(words, " ")
        phrase = array_join(name, " ")
        heading = when(size(name) > 1, f"|{_START}").otherwise("")
        grant_re = format_string(
            f"(^| )({'|'.join(GRANTING_WORDS)}%s) %s | %s licensed ",
            heading,
            phrase,
            phrase,
        )
        similarity = (size(name) + regexp_like(text, grant_re).cast("int")) / (
            size(name) + 1
        )
        return when(contains(text, format_string(" %s ", phrase)), similarity)

    def score_sentence(bigrams: Column) -> Column:
        return try_divide(
            size(array_intersect(bigrams, _bigrams(words))), size(bigrams)
        )

    return array_max(
        concat(transform("names", score_name), transform("sentences", score_sentence))
    )


def _words(text: str) -> Column:
    """Tokenize into lowercase words between boundary tokens.

    Drops negated clauses and ignored words, and normalizes the spelling of "license".
    """
    cleaned = F.replace(
        regexp_replace(lower(text), _NEGATION_PATTERN, " "),
        lit("licenc"),
        lit("licens"),
    )
    words = F.filter(
        regexp_extract_all(cleaned, lit(_WORD_PATTERN), 0),
        lambda word: ~word.isin(*_IGNORED_WORDS),
    )
    return concat(lit([_START]), words, lit([_END]))


def _bigrams(words: Column) -> Column:
    def pair_adjacent(tokens: Column) -> Column:
        return array_compact(
            transform(
                tokens, lambda word, i: concat(word, lit(" "), get(tokens, i + 1))
            )
        )

    return _eval_once(words, pair_adjacent)


def _ngrams(words: Column) -> Column:
    return _eval_once(words, lambda tokens: concat(tokens, _bigrams(tokens)))


def _softmax(logits: Column, temperature: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return _eval_once(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    exp_logits = _eval_once(
        logits,
        lambda arr: transform(arr, lambda x: exp((x - array_max(arr)) / temperature)),
    )
    return _eval_once(exp_logits, normalize)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
