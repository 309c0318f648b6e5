"""Anomaly detection for unit errors and series that are misaligned with their period labels.

Two baselines are computed for each metric across all tickers:

* The typical upward and downward deviation of a figure from its neighbours. Revenue rarely
  deviates, while a profit near zero can be a thousandth of the previous one. A *unit error*
  deviates by roughly a power of 1,000, and by far more than the metric's baseline.
* The *reference metric* whose direction it tracks. A series is *misaligned* if it only tracks
  its reference metric after being shifted by one period.

A series with one or two figures has too few neighbours, so it is compared with the same metric in
the other frequency. ``unjudged_series`` lists the series that are still too short to check.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.evaluation import let
from quarterhouse.functions.numbers import is_number
from quarterhouse.layout import ANNUAL, METRICS, QUARTERLY
from quarterhouse.models.series_evidence import (
    REFERENCE_METRICS,
    EVIDENCE_SCHEMA,
    MIN_CHANGES,
    measure_series,
)
from quarterhouse.operators.documents import explode_frequencies, parse_documents
from quarterhouse.operators.skew import salted_lookup
from quarterhouse.sources.scratch import checkpoint
from quarterhouse.tasks import map_batches

_METRIC_KEY = ("frequency", "section", "metric")

# Smooth the baseline of a metric with few spikes by padding to this count with a typical spike.
_MIN_SAMPLES = 10
_TYPICAL_SPIKE = 0.05
# A unit error must be at least this many times its metric's mean spike.
_UNIT_ERROR_RARITY = 15
# Minimum mean agreement required of a reference metric.
_HIGH_AGREEMENT = 0.8


def flag_suspect_figures(documents: DataFrame) -> DataFrame:
    """Return one row per suspect figure or series.

    A ``unit_slip`` row has the ``period``, the ``figure`` and the ``expected`` figure. Its score
    is the ratio of its spike to the baseline. A ``misaligned`` row has the reference metric
    (``companion``) and the ``shift`` in periods (positive if late, negative if early). Its score
    is the agreement gained by shifting. Either the series or its reference may be the wrong one.

    The baseline aggregates and the few candidates are collected in one pass over the documents.
    """
    raw_evidence = map_batches(
        _build_panels(documents), measure_series, from_arrow_schema(EVIDENCE_SCHEMA)
    )
    evidence = checkpoint(raw_evidence).withColumn(
        "habit", F.struct(*_METRIC_KEY, "trait")
    )
    baselines = _compute_metric_baselines(evidence.where("ticker IS NULL"))
    candidates = evidence.where("ticker IS NOT NULL")
    return (
        salted_lookup(candidates, baselines, "habit", spread_by="ticker", how="inner")
        .selectExpr(
            "ticker",
            *_METRIC_KEY,
            "if(companion IS NULL, 'unit_slip', 'misaligned') AS suspicion",
            "period",
            "figure",
            "figure / pow(1000, rint(total / 3)) AS expected",
            "companion",
            "shift",
            "if(companion IS NULL, abs(total) / usual, total) AS score",
        )
        .where(f"companion IS NOT NULL OR score >= {_UNIT_ERROR_RARITY}")
    )


def unjudged_series(documents: DataFrame) -> DataFrame:
    """Return non-empty series with too few figures for a ``check`` in ``flag_suspect_figures``."""
    series = _build_panels(documents).selectExpr(
        "ticker", "frequency", "inline(series)"
    )
    checks = f"""array_compact(array(
        if(figure_count = 1 AND yardstick IS NULL, 'unit_slip', NULL),
        if(figure_count BETWEEN 1 AND {MIN_CHANGES}, 'misaligned', NULL)))"""
    counts = series.withColumn(
        "figure_count", F.size(_nonzero_magnitudes(F.col("figures")))
    )
    return counts.selectExpr(
        "ticker", *_METRIC_KEY, "figure_count", f"explode({checks}) AS check"
    )


def _compute_metric_baselines(partial_sums: DataFrame) -> DataFrame:
    """Compute each metric's mean rise, mean drop and mean agreement with its reference metric."""
    reference_keys = F.map_from_arrays(
        F.lit(list(REFERENCE_METRICS)),
        F.lit([METRICS[name].key for name in REFERENCE_METRICS]),
    )
    agreement_window = Window.partitionBy(*_METRIC_KEY).orderBy(
        F.isnull("companion"), F.desc("usual"), "trait"
    )
    missing_samples = f"greatest({_MIN_SAMPLES} - samples, 0)"
    smoothed_mean = f"try_divide(total + assumed * {_TYPICAL_SPIKE}, samples + assumed)"
    return (
        partial_sums.groupBy("habit", *_METRIC_KEY, "trait")
        .agg(F.sum("total").alias("total"), F.sum("samples").alias("samples"))
        .withColumn("companion", reference_keys[F.col("trait")])
        .withColumn("assumed", F.expr(f"if(companion IS NULL, {missing_samples}, 0)"))
        .withColumn("usual", F.expr(smoothed_mean))
        .where("NOT companion <=> metric")
        .withColumn("place", F.row_number().over(agreement_window))
        .where(f"companion IS NULL OR (place = 1 AND usual >= {_HIGH_AGREEMENT})")
        .select("habit", "usual", "companion")
    )


def _build_panels(documents: DataFrame) -> DataFrame:
    """Return one row per document and frequency, with its numeric series ordered by period."""
    reference_names = F.lit(["/".join(METRICS[name]) for name in REFERENCE_METRICS])

    def extract_section_series(section: Column) -> Column:
        def build_series_struct(metric: Column) -> Column:
            figures = F.transform(
                "positions", lambda idx: _to_double(F.get(metric["value"], idx))
            )
            full_name = F.concat_ws("/", section["key"], metric["key"])
            other_series = F.col("other_sections")[section["key"]][metric["key"]]
            magnitudes = F.sort_array(
                _nonzero_magnitudes(F.transform(other_series, _to_double))
            )
            median = let(
                magnitudes, lambda arr: F.get(arr, F.shiftright(F.array_size(arr), 1))
            )
            expected = median * F.when(F.col("frequency") == ANNUAL, 2).otherwise(0.5)
            return let(
                figures,
                lambda values: F.struct(
                    section["key"].alias("section"),
                    metric["key"].alias("metric"),
                    F.array_position(reference_names, full_name).alias("companion"),
                    values.alias("figures"),
                    F.when(F.size(_nonzero_magnitudes(values)) < 3, expected).alias(
                        "yardstick"
                    ),
                ),
            )

        return F.transform(F.map_entries(section["value"]), build_series_struct)

    series = F.flatten(
        F.array_compact(F.transform(F.map_entries("sections"), extract_section_series))
    )
    frequency_rows = explode_frequencies(
        parse_documents(documents),
        dated=parts.dated_rows,
        sections=parts.sections,
        other_sections=lambda freq: parts.sections(
            QUARTERLY if freq == ANNUAL else ANNUAL
        ),
    )
    return (
        frequency_rows.where("size(dated) > 0")
        .withColumns(
            {"periods": F.map_keys("dated"), "positions": F.map_values("dated")}
        )
        .select("ticker", "frequency", "periods", series.alias("series"))
    )


def _nonzero_magnitudes(figures: Column) -> Column:
    return F.filter(
        F.transform(figures, lambda x: F.abs(x)), lambda magnitude: magnitude > 0
    )


def _to_double(cell: Column) -> Column:
    return F.when(is_number(cell), cell).cast("double")
