"""Vectorized NumPy statistics for the series in a batch of documents, run inside a Spark task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Metrics that appear in most documents and correlate with many other metrics.
REFERENCE_METRICS = (
    "revenue",
    "cost_of_sales",
    "net_income",
    "operating_income",
    "total_assets",
    "total_liabilities",
    "market_cap",
    "closing_price",
)

# Rows with a null ticker are partial aggregates of a trait. All others are anomaly candidates.
EVIDENCE_SCHEMA = pa.schema(
    {
        "frequency": pa.string(),
        "section": pa.string(),
        "metric": pa.string(),
        "trait": pa.string(),
        "total": pa.float64(),
        "samples": pa.float64(),
        "ticker": pa.string(),
        "period": pa.date32(),
        "figure": pa.float64(),
        "shift": pa.int32(),
    }
)

# Spikes are on a log10 scale. A unit error is within this tolerance of a multiple of three.
_UNIT_ERROR_TOLERANCE = 0.5
# Cap spikes at this value so that unit errors do not inflate the baseline.
_MAX_NORMAL_SPIKE = 1.0
# An annual figure is 1x to 4x a quarterly one: 2x, plus or minus this log10 tolerance.
_REFERENCE_TOLERANCE = 0.3

# Agreement is 1 if two series always move in the same direction, and -1 if they never do.
MIN_CHANGES = 8
_HIGH_AGREEMENT = 0.8
_LOW_AGREEMENT = 0.2


def measure_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``EVIDENCE_SCHEMA`` batches from rows of ``ticker, frequency, periods, series``.

    Each series has a ``section``, a ``metric``, a ``companion`` (its 1-based index in
    ``REFERENCE_METRICS``, or 0) and ``figures`` (one per period). A series with fewer than three
    figures may have a ``yardstick``: its expected magnitude, estimated from the other frequency.
    """
    for batch in batches:
        panel = _Panel(batch)
        if len(panel.figures):
            yield from _compute_spike_evidence(panel)
            yield from _compute_agreement_evidence(panel)


class _Panel:
    """A batch's figures flattened into one array, with the series and period index of each."""

    def __init__(self, batch: pa.RecordBatch):
        series = batch["series"].flatten()
        row_idx = _get_parent_indices(batch["series"])
        self.figures = series.field("figures").flatten().to_numpy(zero_copy_only=False)
        self.series = _get_parent_indices(series.field("figures"))
        self.companion = series.field("companion").to_numpy()[self.series]
        self.yardstick = series.field("yardstick").to_numpy(zero_copy_only=False)
        self.periods = batch["periods"].flatten()
        offset = np.arange(len(self.series)) - np.searchsorted(self.series, self.series)
        self.period = (
            np.searchsorted(_get_parent_indices(batch["periods"]), row_idx)[self.series]
            + offset
        )
        self._tickers = batch["ticker"].take(row_idx)
        self._names = {
            "frequency": batch["frequency"].take(row_idx),
            "section": series.field("section"),
            "metric": series.field("metric"),
        }
        full_names = pc.binary_join_element_wise(*self._names.values(), "/")
        self._metric = full_names.dictionary_encode().indices.to_numpy()
        self._first_of_metric = np.unique(self._metric, return_index=True)[1]

    def sums(
        self, trait: str, series_idx: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Return one row per metric with the sum and count of ``values``."""
        metric_idx = self._metric[series_idx]
        num_metrics = len(self._first_of_metric)
        return self._rows(
            trait,
            self._first_of_metric,
            total=np.bincount(metric_idx, values, num_metrics),
            samples=np.bincount(metric_idx, minlength=num_metrics),
        )

    def candidates(
        self, trait: str, series_idx: np.ndarray, **columns
    ) -> pa.RecordBatch:
        return self._rows(
            trait, series_idx, ticker=self._tickers.take(series_idx), **columns
        )

    def _rows(self, trait: str, series_idx: np.ndarray, **columns) -> pa.RecordBatch:
        null_columns = dict.fromkeys(EVIDENCE_SCHEMA.names, pa.nulls(len(series_idx)))
        key_columns = {
            name: values.take(series_idx) for name, values in self._names.items()
        }
        return pa.record_batch(
            null_columns
            | key_columns
            | columns
            | {"trait": pa.repeat(trait, len(series_idx))}
        ).cast(EVIDENCE_SCHEMA)


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(
        np.arange(len(list_array)), pc.list_value_length(list_array).to_numpy()
    )


def _compute_spike_evidence(panel: _Panel) -> Iterator[pa.RecordBatch]:
    """Yield per-metric spike aggregates and unit error candidates.

    A spike is how far a figure's log10 magnitude falls outside the range of its two neighbours.
    """
    nonzero_idx = np.flatnonzero(np.abs(panel.figures) > 0)
    series_idx = panel.series[nonzero_idx]
    log_abs = np.log10(np.abs(panel.figures[nonzero_idx]))
    # The first and last figures of a series use their two nearest neighbours.
    before = np.where(
        np.diff(series_idx, prepend=-1), np.roll(log_abs, -2), np.roll(log_abs, 1)
    )
    after = np.where(
        np.diff(series_idx, append=-1), np.roll(log_abs, 2), np.roll(log_abs, -1)
    )
    # Compare a short series with its expected magnitude, or else its two figures with each other.
    length = np.bincount(series_idx)[series_idx]
    other = np.where(
        length == 2, np.bincount(series_idx, log_abs)[series_idx] - log_abs, log_abs
    )
    expected = np.log10(panel.yardstick[series_idx])
    expected = np.where(np.isnan(expected), other, expected)
    lower_bound = np.where(
        length > 2, np.minimum(before, after), expected - _REFERENCE_TOLERANCE
    )
    upper_bound = np.where(
        length > 2, np.maximum(before, after), expected + _REFERENCE_TOLERANCE
    )
    spike = log_abs - np.clip(log_abs, lower_bound, upper_bound)
    for trait, height in (("rise", spike), ("drop", -spike)):
        is_spike = (height > 0) & (length > 2)
        yield panel.sums(
            trait, series_idx[is_spike], np.minimum(height[is_spike], _MAX_NORMAL_SPIKE)
        )
        exponent = 3 * np.rint(height / 3)
        is_unit_error = (exponent > 0) & (
            np.abs(height - exponent) <= _UNIT_ERROR_TOLERANCE
        )
        yield panel.candidates(
            trait,
            series_idx[is_unit_error],
            total=spike[is_unit_error],
            figure=panel.figures[nonzero_idx[is_unit_error]],
            period=panel.periods.take(panel.period[nonzero_idx[is_unit_error]]),
        )


def _compute_agreement_evidence(panel: _Panel) -> Iterator[pa.RecordBatch]:
    """Yield agreement aggregates per reference metric, and series a one-period shift would align."""
    directions = np.nan_to_num(np.sign(np.diff(panel.figures, append=np.nan)))
    directions[np.diff(panel.series, append=-1) != 0] = 0

    def compute_agreement(reference: np.ndarray) -> np.ndarray:
        products = directions * reference[panel.period]
        counts = np.bincount(panel.series, np.abs(products))
        return np.bincount(panel.series, products) / np.where(
            counts >= MIN_CHANGES, counts, np.nan
        )

    for reference_idx, metric in enumerate(REFERENCE_METRICS, start=1):
        # Each document's last direction is 0, so np.roll cannot leak into the next document.
        reference = np.bincount(
            panel.period, directions * (panel.companion == reference_idx)
        )
        unshifted = compute_agreement(reference)
        valid_idx = np.flatnonzero(~np.isnan(unshifted))
        yield panel.sums(metric, valid_idx, unshifted[valid_idx])
        for shift in (-1, 1):
            shifted = compute_agreement(np.roll(reference, shift))
            matches = np.flatnonzero(
                (unshifted <= _LOW_AGREEMENT) & (shifted >= _HIGH_AGREEMENT)
            )
            gain = (shifted - unshifted)[matches]
            yield panel.candidates(
                metric, matches, total=gain, shift=np.full(len(matches), shift)
            )
