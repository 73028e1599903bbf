"""Score texts for toxicity with a weighted lexicon, and train the lexicon on labelled texts."""

import math
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    xxhash64,
)

from wearwatch.llm.batches import (
    cache_per_worker,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from wearwatch.llm.folding import fold_words
from wearwatch.llm.lexicon import STEM_WILDCARD, Lexicon, Matcher
from wearwatch.llm.minhash_dedup import near_duplicates
from wearwatch.llm.sampling import sample_per_class
from wearwatch.operators.joins import attach
from wearwatch.sources.scratch import materialize

THRESHOLD = 0.7

_STEM_LENGTHS = range(4, 8)
_MIN_TOXIC_TEXTS = 3
_MIN_RATE_RATIO = 8
_TEXTS_PER_BATCH = 500
# Terms per matcher automaton, and terms added to the active set per iteration. Neither limits the total term count.
_TERMS_PER_MATCHER, _TERMS_PER_STEP = 100_000, 500
# Prior standard deviation of a weight around its initial value, L1 penalty on new terms, and bias standard deviation.
_WEIGHT_SPREAD = 150.0
_WEIGHT_COST = 0.005
_BIAS_SPREAD = 3.0
_TOLERANCE = 1e-3


def toxicity_column(
    spark: SparkSession, lexicon: Lexicon, text_col: Column | str = "text"
) -> Column:
    """Return a struct column with the toxicity metrics of each text; see ``score_toxicity``."""
    get_matcher = cache_per_worker(
        spark, Matcher, list(lexicon.weights), list(lexicon.exceptions)
    )

    def score_text(text: str) -> tuple:
        matches, n_words = get_matcher().match(text)
        weight = math.fsum(
            lexicon.weights[term] * count for term, count in matches.items()
        )
        return (
            _logistic(lexicon.bias + weight / lexicon.length_norm(n_words)),
            n_words,
            sorted(matches.items()),
        )

    schema = "score double, n_words bigint, matches array<struct<term: string, count: bigint>>"
    return apply_text_udf(
        spark,
        text_col,
        lambda texts: list(zip(*map(score_text, texts.to_pylist()))),
        schema,
    )


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = Lexicon(),
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= threshold), ``n_words`` and ``matches`` for each full text.

    Null and empty texts get the same score as a text with no matches. Rows, including duplicates, are scored
    independently without a shuffle. Existing columns are preserved unless an output column has the same name.
    """
    scored = with_struct_fields(
        docs, toxicity_column(docs.sparkSession, lexicon, text_col)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_lexicon(
    df: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    start: Lexicon = Lexicon(),
    max_examples: int = 5000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict toxicity, and fit all weights by logistic regression.

    Trains on up to ``max_examples`` full texts per class (0 and 1) and considers every discriminative term in them.
    Near-duplicates with the same label count as one text. The bias is adjusted to equal class priors, so scores don't
    depend on class balance. Other labels, including null, are ignored. If either class has no examples,
    ``start`` is returned unchanged.
    """
    valid = df.filter(col(label_col).isin(0, 1)).select(
        sanitize_text(text_col).alias("text"), col(label_col).alias("toxic")
    )
    examples = sample_per_class(_drop_near_duplicates(valid), "toxic", max_examples)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return start
    fitted = _fit_active_set(
        start,
        _match_terms(
            examples,
            start,
            _find_discriminative_terms(examples, class_counts[1] / class_counts[0]),
        ),
    )
    return replace(
        fitted, bias=fitted.bias + math.log(class_counts[0] / class_counts[1])
    )


def _with_key(examples: DataFrame) -> DataFrame:
    return examples.withColumn("key", xxhash64("text", "toxic"))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one text per label in each near-duplicate cluster, since two texts may differ only by an insult."""
    keyed = materialize(_with_key(examples))
    clusters = near_duplicates(keyed, key="key").select("key", "component_id")
    members = attach(clusters, keyed.select("key", "toxic").distinct(), ["key"])
    representatives = members.groupBy("component_id", "toxic").agg(
        F.min("key").alias("key")
    )
    return attach(keyed, representatives.select("key"), ["key"], "left_semi").select(
        *examples.columns
    )


def _find_discriminative_terms(examples: DataFrame, class_ratio: float) -> DataFrame:
    """Return the terms whose relative document frequency is much higher in toxic texts than in clean ones."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ratio = col("toxic") / ((col("clean") + 0.5) * class_ratio)
    candidates = materialize(
        counts.filter((col("toxic") >= _MIN_TOXIC_TEXTS) & (ratio >= _MIN_RATE_RATIO))
    )
    # A stem is redundant if it has the same document frequency as a longer term that starts with it.
    bare_term = F.replace("term", lit(STEM_WILDCARD))
    stems = array(
        *(
            concat(bare_term.substr(1, length), lit(STEM_WILDCARD))
            for length in _STEM_LENGTHS
        )
    )
    prefixes = candidates.withColumn("stem", explode(stems)).filter("stem != term")
    redundant = prefixes.select(col("stem").alias("term"), "toxic", "clean")
    return materialize(
        candidates.join(redundant, candidates.columns, "left_anti").select("term")
    )


def _stems(words: Collection[str]) -> set[str]:
    return {
        word[:length] + STEM_WILDCARD
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean texts that contain each word and stem."""
    for batch in batches:
        for offset in range(0, len(batch), _TEXTS_PER_BATCH):
            clean, toxic = counts = Counter(), Counter()
            for row in batch.slice(offset, _TEXTS_PER_BATCH).to_pylist():
                words = set(fold_words(row["text"]))
                counts[bool(row["toxic"])].update(words | _stems(words))
            if terms := list(clean.keys() | toxic.keys()):
                columns = {
                    "toxic": [toxic[term] for term in terms],
                    "clean": [clean[term] for term in terms],
                }
                yield pa.record_batch({"term": terms, **columns})


def _match_terms(
    examples: DataFrame, start: Lexicon, candidates: DataFrame
) -> DataFrame:
    """Match all initial and candidate terms, returning one row per text and term shard."""
    new_terms = candidates.filter(~col("term").isin(*start.weights))
    n_shards = new_terms.count() // _TERMS_PER_MATCHER + 1
    shard_matches = []
    for shard in range(n_shards):
        terms = sorted(
            row.term
            for row in new_terms.filter(
                pmod(xxhash64("term"), n_shards) == shard
            ).collect()
        )
        weights = dict.fromkeys(terms, 0.0) | (
            dict(start.weights) if shard == 0 else {}
        )
        matched = with_struct_fields(
            _with_key(examples),
            toxicity_column(examples.sparkSession, replace(start, weights=weights)),
        )
        shard_matches.append(
            materialize(matched.select("key", "toxic", "n_words", "matches"))
        )
    return reduce(DataFrame.union, shard_matches)


def _fit_active_set(start: Lexicon, matched: DataFrame) -> Lexicon:
    """Fit weights for all matched terms with an active-set method, collecting only the matches of active terms.

    After each fit, Spark computes the gradient of every inactive term, and the steepest are added to the active set.
    Once no inactive term's gain exceeds the L1 penalty, zero is the optimal weight for all of them.
    """
    spark, active_set = matched.sparkSession, start
    texts = (
        matched.select("key", "toxic", "n_words").distinct().toArrow().sort_by("key")
    )
    matches = matched.select("key", inline("matches"))
    while True:
        active = broadcast(
            spark.createDataFrame(
                pa.table({"term": pa.array(list(active_set.weights), pa.string())})
            )
        )
        fitted, errors = _fit_weights(
            active_set, texts, matches.join(active, "term", "left_semi").toArrow()
        )
        residuals = pa.table(
            {
                "key": texts["key"],
                "pull": -errors / start.length_norm(texts["n_words"].to_numpy()),
            }
        )
        inactive = matches.join(active, "term", "left_anti").join(
            broadcast(spark.createDataFrame(residuals)), "key"
        )
        # Decimal sums are order-independent, so term selection does not depend on partitioning.
        gains = inactive.groupBy("term").agg(
            expr("sum(CAST(count * pull AS decimal(28, 15)))").alias("gain")
        )
        selected = (
            gains.filter(col("gain") > _WEIGHT_COST)
            .orderBy(desc("gain"), "term")
            .take(_TERMS_PER_STEP)
        )
        if not selected:
            return fitted
        active_set = replace(
            active_set,
            weights={row.term: 0.0 for row in selected} | dict(active_set.weights),
        )


def _fit_weights(
    lexicon: Lexicon, texts: pa.Table, matches: pa.Table
) -> tuple[Lexicon, np.ndarray]:
    """Fit non-negative weights by projected gradient descent with momentum; return the lexicon and per-text errors.

    Weights are regularised towards their initial values. A term that merely co-occurs with abusive terms, such as a
    word from a frequently quoted toxic text, adds no predictive value. Its weight converges to zero and it is dropped.
    """
    terms = list(lexicon.weights)
    labels = texts["toxic"].to_numpy()
    matches = matches.sort_by([("key", "ascending"), ("term", "ascending")])
    rows = np.searchsorted(texts["key"].to_numpy(), matches["key"].to_numpy())
    matched_terms = matches["term"].combine_chunks()
    values = (
        matches["count"].to_numpy()
        / lexicon.length_norm(texts["n_words"].to_numpy())[rows]
    )
    # Model the bias as the weight of an extra feature that is 1 for every text.
    columns = np.append(
        pc.index_in(matched_terms, pa.array(terms, pa.string())),
        np.full(len(labels), len(terms)),
    )
    rows = np.append(rows, np.arange(len(labels)))
    values = np.append(values, np.ones(len(labels)))
    is_term = np.arange(len(terms) + 1) < len(terms)
    prior = np.array([*lexicon.weights.values(), lexicon.bias])
    l2_penalty = np.where(is_term, _WEIGHT_SPREAD, _BIAS_SPREAD) ** -2.0
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + l2_penalty
    )
    l1_penalty = _WEIGHT_COST * (is_term & (prior == 0))
    weights = lookahead = prior
    momentum_steps, grad_norm = 0, math.inf
    while grad_norm > _TOLERANCE:
        errors = _logistic(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = (
            np.bincount(columns, values * errors[rows])
            + l2_penalty * (lookahead - prior)
            + l1_penalty
        )
        updated = np.maximum(
            lookahead - gradient / curvature, np.where(is_term, 0, -np.inf)
        )
        descent = (updated - lookahead) * curvature
        momentum_steps = momentum_steps + 1 if descent @ (updated - weights) > 0 else 0
        grad_norm = np.abs(descent).max()
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    *fitted, bias = weights.round(3).tolist()
    errors = _logistic(np.bincount(rows, values * weights[columns])) - labels
    return (
        replace(
            lexicon,
            weights={term: weight for term, weight in zip(terms, fitted) if weight},
            bias=bias,
        ),
        errors,
    )


def _logistic(log_odds: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(log_odds / 2)) / 2
