"""Cluster the members of each group by similarity without materializing all pairs.

Each group is partitioned into blocks of bounded weight, and a task compares the members of one
*tile*: a block with itself, or two blocks with each other. It skips members that it has already
connected and emits only a spanning forest.

A multi-block group is first partitioned with two independent hash seeds and compared within
blocks. This costs two rows per member and merges a cluster of near-duplicates of any size. Only
the residual members, those outside the group's largest component, are then compared with every
block. The resulting components are therefore the same as for an all-pairs comparison.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.llm import joins
from quarterhouse.llm.batches import (
    Batches,
    flatten_bytes,
    map_in_arrow,
    find_run_starts,
    rebatch_by_group,
)
from quarterhouse.llm.components import connected_components
from quarterhouse.llm.minhash import MinHasher, meets_jaccard_threshold, hash_shingles
from quarterhouse.sources.scratch import checkpoint

_TILE_KEYS = ["group", "low_block", "high_block"]


class SimilarityConfig(NamedTuple):
    """The shingle ``width`` in words and the Jaccard similarity threshold in ``percent``."""

    width: int
    percent: int


def link_within_groups(
    members: DataFrame,
    features: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return the ``connected_components`` of the similarity edges between nodes in the same group.

    ``members`` has ``group``, ``node`` and ``weight``. ``features`` has each ``node``'s ``sketch``.
    If it also has ``text``, pairs that pass the sketch test are verified on the full shingle sets.
    """
    members = checkpoint(_with_block_counts(members, block_weight))
    components = connected_components(
        _compare_tiles(_build_diagonal_tiles(members), features, similarity)
    )

    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    tiles = _build_residual_tiles(multi_block_members, components, block_weight)
    return connected_components(
        components.union(_compare_tiles(tiles, features, similarity))
    )


def _with_block_counts(members: DataFrame, block_weight: int) -> DataFrame:
    """Add block counts, drop singleton groups, and deduplicate groups with identical members."""
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.min("node").alias("first"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    by_membership = group_stats.filter("size > 1").groupBy(
        "members", "first", "size", "blocks"
    )
    distinct_groups = by_membership.agg(F.min("group").alias("group"))
    # A two-member group always uses a single tile, regardless of weight.
    block_counts = distinct_groups.selectExpr(
        "group", "least(blocks, size - 1) AS blocks"
    )
    return joins.skew_safe_join(
        members, block_counts, "group", spread_by="node", how="inner"
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    replicated = members.select(
        "*", F.expr("explode(if(blocks > 1, array(0, 1), array(0))) AS cut")
    )
    block = F.col("cut") * F.col("blocks") + _assign_block("blocks", F.col("cut"))
    return replicated.withColumns(
        {
            "block": block,
            "low_block": block,
            "high_block": block,
            "label": F.col("node"),
        }
    )


def _build_residual_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Pair each block of members outside their group's largest component with every block."""
    labelled = joins.skew_safe_join(
        members, components, "node", spread_by="group", how="left"
    ).select("group", "node", "weight", F.coalesce("root", "node").alias("label"))
    component_weights = labelled.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max_by("label", F.struct("weight", "label")).alias("bulk"),
        F.ceil(F.max("weight") / block_weight).alias("bulk_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
    )
    disconnected_groups = group_stats.filter("stray_blocks > 0")
    with_stats = joins.skew_safe_join(
        labelled, disconnected_groups, "group", spread_by="node", how="inner"
    )

    is_residual = F.col("label") != F.col("bulk")
    largest_component_block = F.col("stray_blocks") + _assign_block("bulk_blocks")
    block = F.when(is_residual, _assign_block("stray_blocks")).otherwise(
        largest_component_block
    )
    num_paired_blocks = F.col("stray_blocks") + F.when(
        is_residual, F.col("bulk_blocks")
    ).otherwise(0)
    paired_block = F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    return with_stats.select(
        "*", block.alias("block"), paired_block.alias("partner")
    ).withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )


def _assign_block(block_count_column: str, *seed: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node", *seed), F.col(block_count_column))


def _compare_tiles(
    tiles: DataFrame, features: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_features = tiles.select(*_TILE_KEYS, "block", "label", "node").join(
        features, "node"
    )
    partitioned = (
        with_features.drop("node")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
    )
    return map_in_arrow(
        partitioned, _link_tiles, "node long, root long", similarity=similarity
    )


def _link_tiles(batches: Batches, similarity: SimilarityConfig) -> Batches:
    hasher = MinHasher(similarity.percent)
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        tile_starts = find_run_starts(*[batch[key].to_numpy() for key in _TILE_KEYS])
        edges = {
            edge
            for start, end in pairwise([*tile_starts, len(batch)])
            for edge in _find_spanning_links(batch[start:end], hasher, similarity)
        }
        nodes, roots = np.array(list(edges), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": nodes, "root": roots})


def _find_spanning_links(
    tile: pa.RecordBatch, hasher: MinHasher, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    labels = tile["label"].to_numpy().copy()
    sketches = flatten_bytes(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1)
    has_texts = "text" in tile.column_names
    get_shingles = cache(
        lambda member: hash_shingles(tile["text"][member].as_py(), similarity.width)
    )
    # This is 0 for a single-block tile, where each member is compared with all later members.
    low_block_size = (
        tile["block"].to_numpy().searchsorted(tile["high_block"][0].as_py())
    )
    for member in range(low_block_size or len(tile) - 1):
        start = low_block_size or member + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[member])
        for candidate in candidates[
            hasher.may_be_alike(sketches[member], sketches[candidates])
        ].tolist():
            if labels[candidate] == labels[member]:
                continue
            if has_texts and not meets_jaccard_threshold(
                get_shingles(member), get_shingles(candidate), similarity.percent
            ):
                continue
            yield labels[candidate], labels[member]
            labels[labels == labels[candidate]] = labels[member]
