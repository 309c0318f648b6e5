"""Profile the completeness and distribution of metrics across all tickers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.numbers import (
    AMOUNT_TYPE,
    PLACEHOLDERS,
    is_number,
    to_amount,
)
from quarterhouse.layout import QUARTERLY
from quarterhouse.operators.documents import (
    explode_frequencies,
    explode_series,
    explode_dated_cells,
    parse_documents,
)
from quarterhouse.operators.skew import filter_by_keys, with_rank
from quarterhouse.sources.scratch import checkpoint

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A double preserves 15 digits: any number of up to 15 characters, or six decimals below a billion.
_SAFE_LENGTH = 15
_SAFE_MAGNITUDE = 10**9


def profile_completeness(documents: DataFrame) -> DataFrame:
    """Count each metric's cells by category: numeric, placeholder, other text and null."""
    extracted = explode_frequencies(
        parse_documents(documents), labels=parts.labels, sections=parts.sections
    )
    # Include the labels under an empty section name to count the period rows per frequency.
    sections = F.expr("map_concat(map('', map('', labels)), sections)")
    cells = (
        explode_series(extracted.withColumn("sections", sections))
        .selectExpr(
            "*", "posexplode_outer(slice(series, 1, array_size(labels))) AS (idx, cell)"
        )
        .withColumn("amount", to_amount("cell"))
    )
    counts = checkpoint(
        cells.groupBy("frequency", "section", "metric").agg(
            F.expr("count(idx) AS positions"),
            F.expr("count(cell) AS filled"),
            F.expr("count(amount) AS number_cells"),
            F.count_if(F.col("cell").isin(*PLACEHOLDERS)).alias("placeholder_cells"),
            F.expr("min(amount) AS min_amount"),
            F.expr("max(amount) AS max_amount"),
        )
    )
    # One row per frequency, so this is small enough to broadcast.
    totals = counts.filter("section = ''").selectExpr(
        "frequency", "positions AS period_rows"
    )
    return (
        counts.filter("section != ''")
        .join(F.broadcast(totals), "frequency")
        .selectExpr(
            "frequency",
            "section",
            "metric",
            "number_cells",
            "placeholder_cells",
            "filled - number_cells - placeholder_cells AS other_cells",
            "period_rows - filled AS null_cells",
            "min_amount",
            "max_amount",
        )
    )


def count_non_null_cells(documents: DataFrame) -> DataFrame:
    """Count non-null cells for every frequency, section and metric found in the documents."""
    extracted = explode_frequencies(
        parse_documents(documents), rows=parts.row_count, sections=parts.sections
    )
    count_sql = (
        "coalesce(sum(array_size(array_compact(slice(series, 1, rows)))), 0) AS cells"
    )
    return (
        explode_series(extracted)
        .groupBy("frequency", "section", "metric")
        .agg(F.expr(count_sql))
    )


def estimate_metric_quantiles(
    documents: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of each quarterly metric per period. Each is an observed value.

    The sketch operates on doubles. Groups with a value that exceeds double precision get exact
    quantiles instead, computed by ranking in a second pass over the documents.
    """
    group_keys = ["period", "metric", "section"]
    numeric_cells = (
        explode_dated_cells(documents, [QUARTERLY])
        .filter(is_number("cell_text"))
        .selectExpr(
            *group_keys,
            "ticker",
            "cell_text",
            f"if(length(cell_text) > {_SAFE_LENGTH}, cell_text::{AMOUNT_TYPE}, NULL) AS amount",
            "coalesce(double(amount), double(cell_text)) AS estimate",
            f"if(abs(amount) >= {_SAFE_MAGNITUDE}, amount, NULL) AS original",
        )
    )
    approx_quantiles = F.percentile_approx(
        "estimate", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    estimates = checkpoint(
        numeric_cells.groupBy(*group_keys).agg(
            F.count("*").alias("value_count"),
            F.count("original").alias("too_precise"),
            approx_quantiles.alias("estimates"),
        )
    )
    approx_result = estimates.filter("too_precise = 0").withColumns(
        {
            name: F.get("estimates", idx).cast(AMOUNT_TYPE)
            for idx, name in enumerate(quantiles)
        }
    )
    output_columns = ["section", "metric", "period", "value_count", *quantiles]
    fallback_groups = estimates.filter("too_precise > 0")
    if fallback_groups.isEmpty():
        return approx_result.select(output_columns)
    amounts = numeric_cells.select(
        *group_keys, "ticker", F.col("cell_text").cast(AMOUNT_TYPE).alias("amount")
    )
    ranked = with_rank(
        checkpoint(filter_by_keys(amounts, fallback_groups, group_keys)),
        ["amount", "ticker"],
        group_keys,
    )
    exact_result = ranked.groupBy(*group_keys).agg(
        F.count("*").alias("value_count"),
        *[
            F.expr(
                f"min(amount) FILTER (WHERE place >= {probability} * group_size)"
            ).alias(name)
            for name, probability in quantiles.items()
        ],
    )
    return approx_result.select(output_columns).union(
        exact_result.select(output_columns)
    )
