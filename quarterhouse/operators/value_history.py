"""Build the SCD Type 2 history of each figure across all versions of its ticker's document."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.functions.numbers import to_amount
from quarterhouse.layout import INCOME, QUARTERLY
from quarterhouse.operators import versions
from quarterhouse.operators.documents import explode_frequencies, parse_documents
from quarterhouse.operators.skew import (
    SEGMENT,
    filter_boundary_keys,
    broadcast_if_small,
    partition_into_segments,
)
from quarterhouse.operators.versions import VERSION_ORDER

_FIGURE_KEY = ("ticker", "period", "metric")
_CHUNK_KEY = ("ticker", SEGMENT)

# Spark sizes tasks by compressed bytes, a poor estimate of the cell count after exploding versions.
_VERSIONS_PER_SEGMENT = 10_000
_CELLS_PER_STRETCH = 50_000
_CELLS_PER_TASK = 500_000


def build_value_history(
    stored: DataFrame, responses: DataFrame, section: str = INCOME
) -> DataFrame:
    """Return every historical value of each quarterly figure with its validity interval.

    Runs of equal values are detected per *chunk*: a ticker's versions within one segment. Runs
    are then merged for the few tickers that may span segments or whose chunks are large enough
    to be split. The task count scales with the number of cells, keeping task size bounded.
    """
    documents = versions.union_versions(stored, responses)
    quarterly = explode_frequencies(
        parse_documents(documents),
        [QUARTERLY],
        dated=parts.dated_rows,
        metrics=partial(parts.section, name=section),
    )
    # Shuffle before range partitioning so that its sampling does not parse the documents twice.
    deduplicated = quarterly.drop("frequency").dropDuplicates(
        ["ticker", *VERSION_ORDER]
    )
    with_counts = deduplicated.selectExpr(
        "*",
        "bigint(array_size(map_keys(dated))) * array_size(map_keys(metrics)) AS cells",
    )
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    num_segments = max(parallelism, 1 + documents.count() // _VERSIONS_PER_SEGMENT)
    segments = partition_into_segments(
        with_counts, "ticker", *VERSION_ORDER, count=num_segments
    )
    total_cells = segments.agg(F.sum("cells")).first()[0] or 0
    num_tasks = max(parallelism, 1 + total_cells // _CELLS_PER_TASK)

    chunks_to_merge = broadcast_if_small(_find_chunks_to_merge(segments))
    standalone_chunks = _null_safe_join(
        segments, chunks_to_merge, _CHUNK_KEY, "left_anti"
    )
    split_chunks = _split_large_chunks(
        _drop_unchanged_versions(
            _null_safe_join(segments, chunks_to_merge, _CHUNK_KEY, "left_semi")
        )
    )
    return (
        _find_value_runs(
            _drop_unchanged_versions(
                standalone_chunks.repartition(num_tasks, *_CHUNK_KEY)
            )
        )
        .selectExpr(*_FIGURE_KEY, "run AS revision", "amount", "valid_from", "valid_to")
        .unionByName(
            _merge_runs(
                _find_value_runs(split_chunks.repartition(num_tasks, *_CHUNK_KEY))
            )
        )
    )


def _find_chunks_to_merge(segments: DataFrame) -> DataFrame:
    """Find chunks that are oversized, lie on a segment boundary or have a null ticker."""
    sizes = segments.groupBy(*_CHUNK_KEY).agg(F.sum("cells").alias("cells"))
    oversized_or_null = sizes.filter(
        f"cells > {_CELLS_PER_STRETCH} OR ticker IS NULL"
    ).select(*_CHUNK_KEY)
    return (
        filter_boundary_keys(segments, "ticker")
        .select(*_CHUNK_KEY)
        .union(oversized_or_null)
        .distinct()
    )


def _drop_unchanged_versions(segments: DataFrame) -> DataFrame:
    """Drop versions identical to the previous one in their chunk, since they cannot start a run."""
    content = F.struct(F.map_entries("dated"), F.map_entries("metrics"))
    previous = F.lag(content).over(
        Window.partitionBy(*_CHUNK_KEY).orderBy(*VERSION_ORDER)
    )
    return segments.withColumn("repeats", F.equal_null(content, previous)).filter(
        "NOT repeats"
    )


def _split_large_chunks(changed_versions: DataFrame) -> DataFrame:
    """Subdivide segments, assigning a new ID each time a chunk reaches the cell limit."""
    cumulative_cells = F.sum("cells").over(
        Window.partitionBy(*_CHUNK_KEY).orderBy(*VERSION_ORDER)
    )
    base_id = F.shiftleft(F.col(SEGMENT).cast("bigint"), 32)
    return changed_versions.withColumn(
        SEGMENT, base_id + F.floor(cumulative_cells / _CELLS_PER_STRETCH)
    )


def _find_value_runs(changed_versions: DataFrame) -> DataFrame:
    """Find runs of consecutive equal amounts per figure and segment, numbered from 1."""
    cells = changed_versions.selectExpr(
        "*", "explode(metrics) AS (metric, series)"
    ).selectExpr("*", "explode(dated) AS (period, idx)")
    version_window = Window.partitionBy(*_FIGURE_KEY, SEGMENT).orderBy(*VERSION_ORDER)
    return (
        with_computed(cells, amount=to_amount(F.get("series", "idx")))
        .filter("amount IS NOT NULL")
        .withColumn("previous", F.lag("amount").over(version_window))
        .filter("NOT amount <=> previous")
        .select(
            *_FIGURE_KEY,
            SEGMENT,
            "amount",
            F.row_number().over(version_window).alias("run"),
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(version_window).alias("valid_to"),
        )
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each figure's runs across segments and assign revision numbers."""
    return (
        _null_safe_join(
            runs, _link_runs_across_segments(runs), [*_FIGURE_KEY, SEGMENT], "left"
        )
        .filter("run > 1 OR continued IS NOT TRUE")
        .selectExpr(
            *_FIGURE_KEY,
            "int(run + coalesce(runs_before, 0)) AS revision",
            "amount",
            "valid_from",
            "coalesce(valid_to, next_start) AS valid_to",
        )
    )


def _link_runs_across_segments(runs: DataFrame) -> DataFrame:
    """Compute the columns needed to merge runs across segments, per figure and segment.

    ``continued`` is true if the first run continues the previous segment's last run.
    ``runs_before`` is the run number offset, and ``next_start`` is the end time of the last run.
    """
    segment_window = Window.partitionBy(*_FIGURE_KEY).orderBy(SEGMENT)
    reverse_window = Window.partitionBy(*_FIGURE_KEY).orderBy(F.desc(SEGMENT))
    summaries = runs.groupBy(*_FIGURE_KEY, SEGMENT).agg(
        F.expr("count(*) AS runs"),
        F.expr("min_by(amount, run) AS first_amount"),
        F.expr("max_by(amount, run) AS last_amount"),
        F.expr("min(valid_from) AS first_start"),
        F.expr("min(valid_from) FILTER (WHERE run > 1) AS second_start"),
    )
    is_continuation = F.equal_null(
        "first_amount", F.lag("last_amount").over(segment_window)
    )
    new_run_count = F.expr("runs - int(continued)")
    new_run_start = F.expr("if(continued, second_start, first_start)")
    return summaries.withColumn("continued", is_continuation).select(
        *_FIGURE_KEY,
        SEGMENT,
        "continued",
        (F.sum(new_run_count).over(segment_window) - F.col("runs")).alias(
            "runs_before"
        ),
        F.min(new_run_start)
        .over(reverse_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_start"),
    )


def _null_safe_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so that null keys match as they do in window partitions."""
    renamed = other.withColumnsRenamed({name: f"other_{name}" for name in key})
    return rows.join(renamed, [F.expr(f"{name} <=> other_{name}") for name in key], how)
