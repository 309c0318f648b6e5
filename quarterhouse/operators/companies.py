"""Entity resolution for tickers of the same company, such as share classes and old listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.operators.documents import figures, with_latest_quarter
from quarterhouse.operators.skew import salted_lookup, with_group_minimum
from quarterhouse.operators.versions import get_successful_responses
from quarterhouse.sources.scratch import checkpoint

# Different companies almost never report identical values for all three in the same quarter.
FINGERPRINT_METRICS = ("revenue", "net_income", "total_assets")


def group_tickers_by_company(documents: DataFrame) -> DataFrame:
    """Map each stored ticker to its company's minimum ticker and ticker count.

    Tickers that share a quarter's fingerprint are each linked to the minimum among them, so a
    fingerprint shared by n tickers produces n edges rather than n squared.
    """
    fingerprint = ["period", *FINGERPRINT_METRICS]
    quarters = checkpoint(
        figures(documents, FINGERPRINT_METRICS).select("ticker", *fingerprint)
    ).filter("revenue != 0 AND net_income IS NOT NULL AND total_assets IS NOT NULL")
    edges = with_group_minimum(quarters, fingerprint, "ticker", "parent")
    components = connected_components(edges.selectExpr("ticker AS node", "parent"))
    group_sizes = components.groupBy("parent").agg(F.expr("count(*) + 1 AS group_size"))
    memberships = salted_lookup(
        components, group_sizes, "parent", spread_by="node"
    ).unionByName(group_sizes.withColumn("node", F.col("parent")))
    return (
        documents.select("ticker")
        .join(memberships.withColumnRenamed("node", "ticker"), "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(parent, ticker) AS group_ticker",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def assign_call_tickers(
    work_list: DataFrame, groups: DataFrame, responses: DataFrame
) -> DataFrame:
    """Assign each work list ticker a ``call_ticker`` to request and a ``fallback_ticker``.

    These are the company's two work list tickers that most recently returned statements. Tickers
    that never did rank last, alphabetically. A company with one such ticker has no fallback.
    """
    usable = with_latest_quarter(get_successful_responses(responses)).filter(
        "held IS NOT NULL"
    )
    # Later responses give smaller intervals, so the most recent sorts first.
    age = F.expr("min(timestamp_ntz'1970-01-01' - fetched_at) AS age")
    members = checkpoint(
        work_list.join(groups, "ticker", "left")
        .join(usable.groupBy("ticker").agg(age), "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(group_ticker, ticker) AS company",
            "struct(age IS NULL, age, ticker) AS preference",
        )
    )
    assignments = checkpoint(
        with_group_minimum(members, ["company"], "preference", "called")
    )
    fallback_candidates = assignments.filter("ticker != called.ticker").groupBy(
        "company"
    )
    fallbacks = fallback_candidates.agg(F.min("preference").alias("fallback"))
    return salted_lookup(
        assignments, fallbacks, "company", spread_by="ticker"
    ).selectExpr(
        "ticker", "called.ticker AS call_ticker", "fallback.ticker AS fallback_ticker"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``parent``.

    The minimum node itself has no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They never increase the
    edge count, and each iteration shortens a chain by a constant factor.
    """
    edges = checkpoint(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum of its parent's parents, if the parent has any."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return (
        salted_lookup(edges, min_parents, "parent", spread_by="node")
        .selectExpr("node", "coalesce(least, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its minimum parent."""
    return (
        with_group_minimum(edges, ["node"], "parent", "least")
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has one parent and no parent has a parent of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    return (
        endpoints.groupBy("member")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
