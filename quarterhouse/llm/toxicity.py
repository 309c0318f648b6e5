"""Score documents for toxicity by matching their clauses against a pattern grammar.

The grammar (``toxicity_grammar``) is fixed. The insult lexicon, and how much evidence makes a
document of a given length toxic, are learned from labelled documents. A document's score depends
only on its text.
"""

import math
from collections import Counter
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhouse.functions.evaluation import let
from quarterhouse.llm import joins
from quarterhouse.llm.batches import (
    Batches,
    make_arrow_udf,
    map_in_arrow,
    cache_per_worker,
    split_batches,
)
from quarterhouse.llm.corpus import row_text, select_texts, pack_row
from quarterhouse.llm.toxicity_grammar import (
    KNOWN_INSULTS,
    WORDS_BY_CLASS,
    ClauseGrammar,
    tokenize_clauses,
)
from quarterhouse.sources.scratch import scratch_table

DEFAULT_THRESHOLD = 0.3
MAX_LEXICON_WORDS = 100_000

# Priors: the log odds that a word is an insult, the probability that a document containing an
# insult is toxic, and the coefficients for ``_ClauseScorer.features``.
_KNOWN_INSULT_LOG_ODDS = 4.0
_OTHER_WORD_LOG_ODDS = -8.0
_P_TOXIC_GIVEN_INSULT = 0.9
_PRIOR_COEFFICIENTS = (-4.0, 1.5, 2.5)

_MIN_LOG_ODDS = -2.0  # Words at or below this threshold are not treated as insults.
_FEATURE_DECIMALS = 1
_BATCH_BYTES = 8 << 20


class ToxicityModel(NamedTuple):
    """Per-word insult log odds and logistic regression coefficients for the document features.

    The defaults work without labelled data.
    """

    lexicon: dict[str, float] = dict.fromkeys(KNOWN_INSULTS, _KNOWN_INSULT_LOG_ODDS)
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and a ``predicted`` label for each row.

    ``predicted`` is 1 for scores at or above the threshold. Text with no matching clause, such as
    empty text, gets the model's base score.
    """
    score_udf = _build_score_udf(docs.sparkSession, model)
    scored = select_texts(docs).select("doc_id", score_udf("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    score_udf = _build_score_udf(docs.sparkSession, model)
    return (
        docs.select(pack_row())
        .filter(score_udf(row_text()) < threshold)
        .select("row.*")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_lexicon_words: int = MAX_LEXICON_WORDS
) -> ToxicityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Conflicting labels resolve to 1. The default model is returned unless both classes are present.
    The lexicon keeps the ``max_lexicon_words`` most likely insults.
    """
    with scratch_table(
        _deduplicate_examples(docs, labels), compression="zstd"
    ) as examples:
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel()
        # Contributions of one clean and one toxic document to the log odds of each of their words.
        toxic_rate = min(class_counts[1] / (class_counts[0] + class_counts[1]), 0.5)
        contributions = (
            math.log((1 - _P_TOXIC_GIVEN_INSULT) / (1 - toxic_rate))
            * max(class_counts[1] / class_counts[0], 1),
            math.log(_P_TOXIC_GIVEN_INSULT / toxic_rate),
        )
        lexicon = _fit_lexicon(examples, contributions, max_lexicon_words)
        coefficients = _fit_coefficients(examples, contributions, lexicon)
    insults = {
        word: log_odds for word, log_odds in lexicon.items() if log_odds > _MIN_LOG_ODDS
    }
    return ToxicityModel(insults, coefficients)


class _ClauseScorer:
    """Applies the grammar to clauses that contain a potential insult or threat word."""

    def __init__(self, lexicon: dict[str, float]):
        self._lexicon = lexicon
        self._triggers = {*lexicon, *WORDS_BY_CLASS["violence"].split()}
        self._grammar = ClauseGrammar()

    def features(
        self, text: str, doc_contribution: float = 0.0
    ) -> tuple[float, float, float]:
        """Return an intercept term and the log1p of the total and length-normalized clause scores."""

        def get_insult_weight(word: str) -> float:
            log_odds = self._lexicon.get(word, -math.inf) - doc_contribution
            return _sigmoid(log_odds) if log_odds > _MIN_LOG_ODDS else 0.0

        total_score, word_count = 0.0, 0
        for clause in tokenize_clauses(text):
            word_count += len(clause)
            if not self._triggers.isdisjoint(clause):
                total_score += self._grammar.score(clause, get_insult_weight)
        return (
            1.0,
            math.log1p(total_score),
            math.log1p(100 * total_score / (word_count + 20)),
        )


def _build_score_udf(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[Column | str], Column]:
    get_scorer = cache_per_worker(spark, _ClauseScorer, model.lexicon)
    coefficients = model.coefficients

    def score(text: str) -> float:
        return _sigmoid(
            sum(
                x * weight
                for x, weight in zip(get_scorer().features(text), coefficients)
            )
        )

    return make_arrow_udf(score, pa.float64())


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one text per label for each group of near-duplicates.

    Otherwise every word of a heavily duplicated toxic text would be learned as an insult. Texts
    are grouped by the MinHash of their word trigrams.
    """
    valid_labels = labels.selectExpr("bigint(doc_id)", "int(toxic)").filter(
        "toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def compute_minhash(words: Column) -> Column:
        def hash_trigram(word: Column, idx: Column) -> Column:
            return F.xxhash64(word, F.get(words, idx + 1), F.get(words, idx + 2))

        return F.array_min(F.transform(words, hash_trigram))

    labelled = joins.prefiltered_join(select_texts(docs), doc_labels, ["doc_id"])
    dedup_key = let(F.split("text", " "), compute_minhash).alias("family")
    return (
        labelled.groupBy(dedup_key, "toxic")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _fit_lexicon(
    examples: DataFrame, contributions: tuple[float, float], max_words: int
) -> dict[str, float]:
    counts = map_in_arrow(
        examples, _count_words, "word string, toxic int, documents long"
    )
    is_known_insult = F.col("word").isin(KNOWN_INSULTS)
    prior = F.when(is_known_insult, _KNOWN_INSULT_LOG_ODDS).otherwise(
        _OTHER_WORD_LOG_ODDS
    )
    n_clean = F.expr("sum(documents * (1 - toxic))")
    n_toxic = F.expr("sum(documents * toxic)")
    log_odds = counts.groupBy("word").agg(
        (prior + n_clean * contributions[0] + n_toxic * contributions[1]).alias("odds")
    )
    # Keep words that miss the threshold by one clean document; the leave-one-out features need them.
    candidates = log_odds.filter(
        is_known_insult | (F.col("odds") - contributions[0] > _MIN_LOG_ODDS)
    )
    top_words = (
        candidates.orderBy(is_known_insult.desc(), F.desc("odds"), "word")
        .limit(max_words)
        .collect()
    )
    return ToxicityModel().lexicon | dict(top_words)


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        doc_frequencies = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            doc_frequencies[label].update(
                set(chain.from_iterable(tokenize_clauses(text.as_py())))
            )
        for label, counts in enumerate(doc_frequencies):
            yield pa.record_batch(
                {
                    "word": pa.array(list(counts), pa.string()),
                    "toxic": np.full(len(counts), label, np.int32),
                    "documents": np.fromiter(counts.values(), np.int64),
                }
            )


def _fit_coefficients(
    examples: DataFrame, contributions: tuple[float, float], lexicon: dict[str, float]
) -> tuple[float, ...]:
    """Fit a logistic regression on leave-one-out features, regularized toward the prior."""
    get_scorer = cache_per_worker(examples.sparkSession, _ClauseScorer, lexicon)

    def extract_rounded_features(text: str, label: int) -> list[float]:
        return [
            round(x, _FEATURE_DECIMALS)
            for x in get_scorer().features(text, contributions[label])
        ]

    features = make_arrow_udf(extract_rounded_features, pa.list_(pa.float64()))(
        "text", "toxic"
    )
    # Safe to collect at any input size: the rounded features have at most a few thousand combinations.
    grouped_rows = (
        examples.select(features.alias("x"), "toxic")
        .groupBy("x", "toxic")
        .count()
        .collect()
    )
    x, y, counts = map(np.array, zip(*sorted(grouped_rows)))

    # Scale steps using an upper bound on the Hessian of the loss, so that they never overshoot.
    inv_hessian_bound = np.linalg.inv((x.T * counts) @ x / 4 + np.eye(x.shape[1]))
    weights = prior = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(5000):
        errors = (1 + np.tanh(x @ weights / 2)) / 2 - y
        weights = weights - inv_hessian_bound @ (
            x.T @ (counts * errors) + weights - prior
        )
    return tuple(weights.tolist())


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
