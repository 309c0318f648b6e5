"""Exact substring deduplication: remove previously seen passages using suffix sorting.

A *window* is a substring of ``min_bytes`` bytes. Identical windows are adjacent in suffix order,
with a longest common prefix (LCP) of at least that length. Suffixes are sorted column-wise
(``collection_bwt``), which takes one round per symbol of the longest string and so works best on
many short strings. The corpus is therefore split into short, overlapping fragments and partitioned
into collections so that identical windows are always co-located (``anchors``):

1. Skip fragments whose anchor is unique in the corpus, since they cannot contain a duplicate.
2. Shuffle the remaining candidates by anchor. Each task sorts the suffixes of a collection of
   distinct fragments and emits the first occurrence of every window.
3. Treat all other candidate windows as duplicates and remove the bytes they cover.

Hashes are only used for grouping, never to establish equality, so the result is exact. Sets of
windows are encoded as *edges*: the sorted start and end positions of runs of consecutive windows.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.llm import joins
from quarterhouse.llm.anchors import split_into_fragments
from quarterhouse.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_bounds,
    make_arrow_udf,
    flatten_bytes,
    map_in_arrow,
    split_batches,
    find_run_starts,
    rebatch_by_group,
)
from quarterhouse.llm.collection_bwt import CollectionIndex, RoundFiles
from quarterhouse.llm.corpus import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    row_text,
    unpack_rows_with_text,
    pack_row,
)
from quarterhouse.sources.filesystem import Location
from quarterhouse.sources.scratch import (
    checkpoint,
    eager_shuffle_cleanup,
    scratch_folder,
    scratch_table,
)

MIN_BYTES = 100
MAX_FRAGMENTS_PER_ANCHOR = 2048

_BATCH_BYTES = 8 << 20
_TEXT_BYTES_PER_BUCKET = 4 << 20
_COLLECTION_BYTES = 8 << 20
_LONG_ANCHOR_PERCENT = 90
_RUN_SCHEMA = "sort_id long, content_key long, start int, end int"
_FRAGMENT_SCHEMA = (
    "sort_id long, content_key long, start int, anchor long, bytes binary"
)
_RECORD_DTYPE = np.dtype(
    [
        ("sort_id", "<i8"),
        ("content_key", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("check", "<i4"),
    ]
)
_REMOVAL_RESULT_TYPE = pa.struct({"kept": pa.binary(), "edges": pa.list_(pa.int32())})


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, external: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is in a window that also occurs earlier, either in a
    document with a smaller id or in the same document. Null ids sort last, and ties on id are
    broken by a text hash. Rows with the same id and text count as one document and each receive
    the same result.

    Suffix sorting spills to files in the shared scratch folder, which must be accessible to
    PyArrow. If that storage is slow (e.g. an object store), set ``external=False`` to sort in
    memory.
    """
    cleaned = _remove_repeats(docs, min_bytes, external, whole_characters=False)
    starts, ends = (
        F.filter("cut.edges", lambda _, index: index % 2 == parity) for parity in (0, 1)
    )
    return cleaned.select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.octet_length(row_text()).cast("long").alias("n_bytes"),
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        "cut.kept",
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, external: bool = True
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages``, preserving all rows and columns.

    Partially removed UTF-8 characters are dropped entirely. The resulting text may be empty.
    """
    cleaned = _remove_repeats(docs, min_bytes, external, whole_characters=True)
    return unpack_rows_with_text(
        cleaned, F.size("cut.edges") > 0, F.col("cut.kept").cast("string")
    )


def _remove_repeats(
    docs: DataFrame, window: int, external: bool, whole_characters: bool
) -> DataFrame:
    rows = docs.select(*build_identity_columns(), pack_row())
    text = row_text().cast("binary")
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = rows.select(*IDENTITY_COLUMNS, text.alias("text"))
        candidates = checkpoint(
            _collect_run_boundaries(_find_candidate_runs(texts, window))
        )
        first_occurrences = _find_first_occurrences(texts, candidates, window, external)
        joined = candidates.join(
            first_occurrences.toDF(*IDENTITY_COLUMNS, "firsts"),
            IDENTITY_COLUMNS,
            "left",
        )
        edges = _symmetric_difference(
            F.col("edges"), F.coalesce("firsts", F.array())
        ).alias("edges")
        repeats = joins.materialize_with_join_hint(
            joined.select(*IDENTITY_COLUMNS, edges), 4 * F.size("edges")
        )

    def remove_spans(
        text: bytes, window_edges: list[int] | None
    ) -> tuple[bytes, list[int]]:
        edges = _to_byte_boundaries(window_edges or [], window)
        parts = [
            text[start:end]
            for start, end in zip([0, *edges[1::2]], [*edges[::2], None])
        ]
        if whole_characters and edges:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts), edges

    rows_with_edges = rows.join(repeats, IDENTITY_COLUMNS, "left")
    return rows_with_edges.select(
        "row",
        make_arrow_udf(remove_spans, _REMOVAL_RESULT_TYPE)(text, "edges").alias("cut"),
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Find fragments whose anchor may be duplicated, shuffling packed records without the text."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(total_bytes // _TEXT_BYTES_PER_BUCKET, 8 * n_partitions)
    # Sort for determinism, so that a retried task sends every record to the same bucket.
    sorted_texts = texts.sortWithinPartitions(*IDENTITY_COLUMNS)
    packed = map_in_arrow(
        sorted_texts,
        _pack_anchors,
        "bucket long, records binary",
        window=window,
        buckets=n_buckets,
    )
    partitioned = packed.repartition("bucket").sortWithinPartitions("bucket")
    return map_in_arrow(partitioned, _find_repeated_anchors, _RUN_SCHEMA)


def _find_first_occurrences(
    texts: DataFrame, candidates: DataFrame, window: int, external: bool
) -> DataFrame:
    """Return the edges of the candidate windows that are first occurrences."""
    spark = texts.sparkSession
    candidate_texts = texts.join(
        joins.materialize_with_join_hint(candidates, 4 * F.size("edges")),
        IDENTITY_COLUMNS,
    )
    extracted = map_in_arrow(
        candidate_texts, _extract_fragments, _FRAGMENT_SCHEMA, window=window
    )
    with scratch_table(extracted, compression="zstd") as fragments, scratch_folder(
        spark
    ) as folder:
        anchor_counts = fragments.groupBy("anchor").count()
        skewed_anchors = anchor_counts.filter(F.col("count") > MAX_FRAGMENTS_PER_ANCHOR)
        joined = joins.skew_safe_join(
            fragments, skewed_anchors, "anchor", spread_by="content_key", how="left"
        )
        collections = joined.filter("count IS NULL").drop("count").repartition("anchor")
        collection_runs = map_in_arrow(
            collections.sortWithinPartitions("anchor", *IDENTITY_COLUMNS, "start"),
            _sort_collections,
            _RUN_SCHEMA,
            window=window,
            folder=Location(spark, folder).uri() if external else None,
        )
        skewed_runs = _first_occurrences_by_window(
            joined.filter("count IS NOT NULL"), window
        )
        return checkpoint(_collect_run_boundaries(collection_runs.union(skewed_runs)))


def _first_occurrences_by_window(fragments: DataFrame, window: int) -> DataFrame:
    """Find first occurrences for skewed anchors by exploding their fragments into windows.

    An anchor has too many fragments for one collection when a very common passage appears in many
    different contexts. Identical windows are combined map-side before the shuffle, and distinct
    windows are distributed evenly.
    """
    offset = F.explode(F.sequence(F.lit(0), F.length("bytes") - window)).alias("offset")
    position = F.struct(*IDENTITY_COLUMNS, F.expr("start + offset AS start"))
    window_bytes = F.substring("bytes", F.col("offset") + 1, window)
    by_bytes = fragments.select("*", offset).groupBy(window_bytes)
    return by_bytes.agg(F.min(position).alias("first")).selectExpr(
        "first.*", "first.start + 1 AS end"
    )


def _collect_run_boundaries(runs: DataFrame) -> DataFrame:
    """Collect the edges of each document's disjoint runs, merging adjacent runs."""
    boundaries = runs.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends")
    )
    return boundaries.select(
        *IDENTITY_COLUMNS,
        _symmetric_difference(F.col("starts"), F.col("ends")).alias("edges")
    )


def _symmetric_difference(left: Column, right: Column) -> Column:
    return F.sort_array(
        F.concat(F.array_except(left, right), F.array_except(right, left))
    )


def _to_byte_boundaries(window_edges: list[int], window: int) -> list[int]:
    """Convert window edges to the boundaries of the merged byte spans they cover."""
    spans = []
    for start, end in zip(window_edges[::2], window_edges[1::2]):
        if not spans or start > spans[-1][1]:
            spans.append([start, None])
        spans[-1][1] = end + window - 1
    return list(chain.from_iterable(spans))


def _pack_anchors(batches: Batches, window: int, buckets: int) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        fragments = split_into_fragments(*flatten_bytes(batch["text"]), window)
        indices, anchor = _combine_anchors(
            fragments.anchor, salt=batch["content_key"][0].as_py()
        )
        bucket = (anchor >> 32) % buckets
        order = np.argsort(bucket << 32 | indices)
        indices = indices[order]
        anchor = anchor[order]
        bucket = bucket[order]

        records = np.empty(len(indices), _RECORD_DTYPE)
        for name in IDENTITY_COLUMNS:
            records[name] = batch[name].to_numpy()[fragments.text[indices]]
        records["start"], records["check"] = fragments.start[indices], anchor
        records["end"] = records["start"] + fragments.windows[indices]
        starts = find_run_starts(bucket)
        packed = to_binary_array(records, np.append(starts, len(bucket)))
        yield pa.record_batch({"bucket": bucket[starts], "records": packed})


def _combine_anchors(anchors: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fragment indices and shuffle keys, emitting each anchor once per batch to limit skew.

    Fragments whose anchor repeats within the batch are emitted under a shared salted anchor, so
    they are still detected as candidates.
    """
    order = anchors.argsort()
    distinct_indices = order[find_run_starts(anchors[order])]
    duplicate_indices = order[_is_duplicated(anchors[order])]
    return np.append(distinct_indices, duplicate_indices), np.append(
        anchors[distinct_indices], anchors[duplicate_indices] ^ salt
    )


def _find_repeated_anchors(batches: Batches) -> Batches:
    for batch in rebatch_by_group(
        split_batches(batches, "records", _BATCH_BYTES), ["bucket"]
    ):
        data, bounds = flatten_bytes(batch["records"])
        records = data.view(_RECORD_DTYPE)
        bucket = (
            batch["bucket"].to_numpy().repeat(np.diff(bounds) // _RECORD_DTYPE.itemsize)
        )
        anchor = (bucket << 32) + records["check"]
        order = anchor.argsort()
        candidates = records[order[_is_duplicated(anchor[order])]]
        yield pa.record_batch(
            {name: candidates[name].copy() for name in _RECORD_DTYPE.names[:-1]}
        )


def _extract_fragments(batches: Batches, window: int) -> Batches:
    """Yield candidate fragments with their bytes, keeping only the earliest copy in each batch."""
    for unsorted_batch in split_batches(batches, "text", _BATCH_BYTES):
        batch = unsorted_batch.sort_by(
            [(name, "ascending") for name in IDENTITY_COLUMNS]
        )
        data, bounds = flatten_bytes(batch["text"])
        fragments = split_into_fragments(data, bounds, window)
        edges = batch["edges"]
        edges = edges.flatten().to_numpy() + bounds[:-1].repeat(
            edges.value_lengths().to_numpy()
        )
        first_byte = bounds[fragments.text] + fragments.start
        candidate_indices = np.flatnonzero(edges.searchsorted(first_byte, "right") % 2)

        raw_bytes = data.tobytes()
        first_index_by_bytes = {}
        byte_ranges = np.array(
            [first_byte, first_byte + fragments.windows + window - 1]
        )[:, candidate_indices]
        for index, start, end in zip(candidate_indices.tolist(), *byte_ranges.tolist()):
            first_index_by_bytes.setdefault(raw_bytes[start:end], index)
        distinct_indices = np.fromiter(first_index_by_bytes.values(), np.int64)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(fragments.text[distinct_indices])
                    for name in IDENTITY_COLUMNS
                },
                "start": fragments.start[distinct_indices].astype(np.int32),
                "anchor": fragments.anchor[distinct_indices],
                "bytes": pa.array(list(first_index_by_bytes), pa.binary()),
            }
        )


def _sort_collections(batches: Batches, window: int, folder: str | None) -> Batches:
    """Yield runs of first occurrences. Input fragments must be sorted by anchor and position."""
    for batch in rebatch_by_group(batches, ["anchor"], _COLLECTION_BYTES):
        dictionary_indices = batch["bytes"].dictionary_encode().indices.to_numpy()
        collection = batch.take(
            find_run_starts(np.maximum.accumulate(dictionary_indices))
        )
        fragment_indices, offsets, group_starts = _find_duplicate_windows(
            collection, window, folder
        )

        # Index windows in corpus order, leaving one unused index after each fragment.
        first_window = sizes_to_bounds(
            pc.binary_length(collection["bytes"]).to_numpy() - window + 2
        )
        is_first = np.ones(first_window[-1], bool)
        duplicate_windows = first_window[fragment_indices] + offsets
        is_first[first_window[1:] - 1] = is_first[duplicate_windows] = False
        is_first[np.minimum.reduceat(duplicate_windows, group_starts)] = True

        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        fragment_indices = first_window.searchsorted(starts, "right") - 1
        shift = (
            collection["start"].to_numpy()[fragment_indices]
            - first_window[fragment_indices]
        )
        yield pa.record_batch(
            {
                **{
                    name: collection[name].take(fragment_indices)
                    for name in IDENTITY_COLUMNS
                },
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
            }
        )


def _find_duplicate_windows(
    collection: pa.RecordBatch, window: int, folder: str | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment indices and offsets of duplicated windows, and each group's start."""
    candidate_indices = _find_candidate_fragments(collection, window)
    with RoundFiles(folder) as files:
        index = CollectionIndex(
            *flatten_bytes(collection["bytes"].take(candidate_indices)), files, window
        )
        matches_previous = np.concatenate(
            [*[lcps >= window for _, lcps in index.chunks()], [False]]
        )
    rows = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    local_indices, offsets = index.locate(rows)
    return (
        candidate_indices[local_indices],
        offsets,
        np.flatnonzero(~matches_previous[rows]),
    )


def _find_candidate_fragments(collection: pa.RecordBatch, window: int) -> np.ndarray:
    """Return the indices of the distinct fragments that may share a window.

    A fragment with a unique anchor cannot share one. This holds for any anchor length, so a second
    pass with longer anchors filters out the many fragments that share only a short phrase or line.
    """
    candidate_indices = np.flatnonzero(_is_duplicated(collection["anchor"].to_numpy()))
    data, bounds = flatten_bytes(collection["bytes"].take(candidate_indices))
    subfragments = split_into_fragments(data, bounds, window, _LONG_ANCHOR_PERCENT)
    order = subfragments.anchor.argsort()
    return candidate_indices[
        np.unique(subfragments.text[order[_is_duplicated(subfragments.anchor[order])]])
    ]


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(find_run_starts(sorted_values), append=len(sorted_values))
    return run_lengths.repeat(run_lengths) > 1
