"""Exact token statistics for a corpus, computed from a histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and truncation statistics for any context limit are
then derived from suffix sums over the histogram, which has one row per distinct length.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse.llm.batches import limit_arrow_batch_size
from quarterhouse.llm.tokenization import tokenize
from quarterhouse.llm.word_cache import flatten_token_ids
from quarterhouse.sources.scratch import checkpoint

_LENGTHS_PER_BUCKET = 1024


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per distinct ``length`` in tokens; see ``with_suffix_sums`` for the columns.

    Every row is counted, including duplicates, and ``doc_id`` is ignored. Empty text has length 0.
    """
    lengths = tokenize(docs, tokenizer_file, then=_lengths, schema="length long")
    histogram = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    with limit_arrow_batch_size(docs.sparkSession):
        return with_suffix_sums(checkpoint(histogram))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics to a histogram with ``length`` and ``documents`` columns:

    - ``documents_from`` and ``tokens_from``: the sums over this and all greater lengths;
    - ``total_documents`` and ``total_tokens``: the corpus totals;
    - ``quantile``: the fraction of documents of this length or shorter;
    - ``truncated_tokens``: the total token count if every document is truncated to this length.
    """
    bucketed = histogram.withColumns(
        {
            "tokens": F.expr("length * documents"),
            "band": F.expr(f"length div {_LENGTHS_PER_BUCKET}"),
        }
    )
    # Running sums are partitioned by length bucket. Only the bucket totals go through a single
    # partition and are broadcast: at most one row per 1,024 tokens of the longest document.
    descending_window = Window.orderBy(F.desc("band"))
    preceding_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_window = Window.partitionBy("band").orderBy(F.desc("length"))
    sum_cols = ("documents", "tokens")
    bucket_totals = bucketed.groupBy("band").agg(
        *[
            F.zeroifnull(F.sum(F.sum(name)).over(preceding_window)).alias(
                f"{name}_above"
            )
            for name in sum_cols
        ],
        *[
            F.sum(F.sum(name)).over(full_window).alias(f"total_{name}")
            for name in sum_cols
        ],
    )
    suffix_sums = bucketed.join(F.broadcast(bucket_totals), "band").withColumns(
        {
            f"{name}_from": F.col(f"{name}_above") + F.sum(name).over(bucket_window)
            for name in sum_cols
        }
    )
    return suffix_sums.selectExpr(
        "length",
        "documents",
        "documents_from",
        "tokens_from",
        "total_documents",
        "total_tokens",
        "(total_documents - documents_from + documents) / total_documents AS quantile",
        "total_tokens - tokens_from + length * documents_from AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the remaining tokens for each ``context_limit``."""
    limit_col = F.explode(F.lit(list(limits)).cast("array<long>")).alias(
        "context_limit"
    )
    by_limit = histogram.select("*", limit_col).groupBy("context_limit")
    return by_limit.agg(
        F.expr("max(if(length > context_limit, documents_from, 0)) AS documents_cut"),
        F.expr(
            "min(total_tokens - if(length > context_limit, tokens_from, 0)) AS uncut_tokens"
        ),
    ).selectExpr(
        "context_limit",
        "documents_cut",
        "uncut_tokens + context_limit * documents_cut AS truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that covers at least each given ``share`` of documents."""
    share_col = F.explode(
        F.array(*[F.lit(Decimal(str(p))) for p in probabilities])
    ).alias("share")
    candidates = histogram.select("*", share_col).filter(
        "total_documents - documents_from + documents >= share * total_documents"
    )
    by_share = candidates.groupBy(F.col("share").cast("double").alias("share"))
    return by_share.agg(F.min("length").alias("length"))


def _lengths(encoded: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch({"length": np.diff(flatten_token_ids(encoded["ids"])[1])})
