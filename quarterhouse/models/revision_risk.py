"""Predict which stored quarters are likely to be revised, to prioritize spare API calls."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.concurrency import run_concurrently
from quarterhouse.functions import document_parts as parts
from quarterhouse.layout import QUARTERLY
from quarterhouse.operators.restatements import align_versions, with_newer_response
from quarterhouse.sources.scratch import checkpoint

NUM_FOLDS = 5

# Whether the quarter was marked preliminary, its age when stored, and how long the vendor has had
# to revise it since. Day counts are bucketed on a log scale, with two buckets per doubling.
_FEATURES = {
    "is_preliminary": "int(get(old.flags, old_idx) <=> 1)",
    "age": "floor(2 * log2(1 + greatest(datediff(stored_at, period), 0)))",
    "wait": "floor(2 * log2(1 + datediff(fetched_at, stored_at)))",
}
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-4


def score_revisions(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return a risk score and ``revised`` label for each stored quarter found in a newer response.

    Tickers are hashed into folds, and each fold is scored by a logistic regression trained on the
    others. The features have low cardinality, so the examples are pre-aggregated into counts and
    the regressions iterate over that small table.
    """
    revenues = align_versions(
        with_newer_response(stored, responses),
        [QUARTERLY],
        flags=parts.flags,
        revenue=partial(parts.amounts, metric="revenue"),
    )
    examples = checkpoint(
        revenues.selectExpr("*", "inline(shared_rows)")
        .selectExpr(
            "ticker",
            "period",
            "get(old.revenue, old_idx) != get(new.revenue, new_idx) AS revised",
            f"int(pmod(xxhash64(ticker), {NUM_FOLDS})) AS fold",
            *[f"{feature} AS {name}" for name, feature in _FEATURES.items()],
        )
        .filter("revised IS NOT NULL")
    )
    example_counts = examples.groupBy(
        "fold", F.expr("int(revised) AS label"), *_FEATURES
    ).count()
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    features_df = checkpoint(assembler.transform(example_counts))
    score_exprs = run_concurrently(
        stored.sparkSession,
        *[
            partial(_fit_logistic_regression, features_df.filter(f"fold != {fold}"))
            for fold in range(NUM_FOLDS)
        ],
    )
    return examples.select(
        "ticker",
        "period",
        "revised",
        F.get(F.array(*score_exprs), "fold").alias("score"),
    )


def _fit_logistic_regression(cases: DataFrame) -> Column:
    """Fit a model and return its revision probability as a Column, or 0.5 if the input is empty."""
    if cases.isEmpty():
        return F.lit(0.5)
    model = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, tol=_TOLERANCE
    ).fit(cases)
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
