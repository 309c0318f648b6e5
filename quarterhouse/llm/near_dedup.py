"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

1. Compute each text's signature once, and collapse identical texts into a single node.
2. Treat nodes that share an LSH band as candidate pairs. Filter the pairs by the XOR of their odd
   sketches, without reading the texts, and cluster the pairs that pass.
3. Fetch only the clustered texts, and verify their edges against the full shingle sets.

There are no false positives. The false negative rate per edge is about 1 in 100,000 at the
threshold and falls steeply above it. Buckets and clusters have no size limit (see ``linking``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.llm import joins
from quarterhouse.llm.batches import Batches, map_in_arrow, split_batches
from quarterhouse.llm.corpus import (
    IDENTITY_COLUMNS,
    text_digest,
    build_identity_columns,
    select_texts,
    pack_row,
)
from quarterhouse.llm.linking import SimilarityConfig, link_within_groups
from quarterhouse.llm.minhash import MinHasher, hash_shingles
from quarterhouse.sources.scratch import (
    checkpoint,
    eager_shuffle_cleanup,
    scratch_table,
)

SKETCHES_PER_BLOCK = 256
TEXTS_PER_BLOCK = 64

_SHINGLES_PER_BLOCK = 1 << 20
_BATCH_BYTES = 4 << 20
_METADATA_SCHEMA = "doc_id long, sort_id long, content_key long, digest binary"
_SIGNATURE_SCHEMA = (
    f"{_METADATA_SCHEMA}, n_shingles long, bands array<long>, sketch binary"
)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are connected if the Jaccard similarity of their word shingle sets is at least
    ``min_percent``. A connected component's id is its smallest ``doc_id`` (null only if all its
    ids are null), and rows with that id are marked ``kept``. Texts without words never match.
    """
    metadata, assignments = _cluster_documents(
        docs, SimilarityConfig(shingle_words, min_percent)
    )
    joined = joins.skew_safe_join(
        metadata, assignments, "digest", spread_by="content_key", how="left"
    )
    component_id = F.when(F.isnull("is_first"), F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row with the smallest id from each connected component, preserving all columns."""
    _, assignments = _cluster_documents(
        docs, SimilarityConfig(shingle_words, min_percent)
    )
    rows = select_texts(docs, *build_identity_columns(), pack_row()).select(
        "row", *IDENTITY_COLUMNS, text_digest("text")
    )
    joined = joins.skew_safe_join(
        rows, assignments, "digest", spread_by="content_key", how="left"
    )
    representatives = (
        joined.filter("is_first")
        .groupBy("digest")
        .agg(F.min_by("row", "sort_id").alias("row"))
    )
    return (
        joined.filter("is_first IS NULL")
        .select("row")
        .union(representatives.select("row"))
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row metadata and component assignments for texts with exact or near duplicates."""
    texts = select_texts(docs, *build_identity_columns()).select(
        "doc_id", *IDENTITY_COLUMNS, text_digest("text"), F.col("text").cast("binary")
    )
    signatures = map_in_arrow(
        texts, _compute_signatures, _SIGNATURE_SCHEMA, similarity=similarity
    )
    # Materialize the node ids so that recomputation after executor loss cannot change them.
    with_node_ids = signatures.withColumn("node", F.monotonically_increasing_id())
    with eager_shuffle_cleanup(docs.sparkSession), scratch_table(
        with_node_ids
    ) as signature_table:
        nodes = checkpoint(_deduplicate_texts(signature_table))
        buckets = nodes.select(
            F.explode("bands").alias("group"), "node", F.lit(1).alias("weight")
        )
        sketches = nodes.select("node", "sketch")
        clusters = link_within_groups(buckets, sketches, similarity, SKETCHES_PER_BLOCK)
        components = _verify_clusters(clusters, nodes, texts, similarity)
        metadata = signature_table.select(
            "doc_id", "content_key", "digest", "n_shingles"
        )
        return checkpoint(metadata), checkpoint(
            _assign_component_ids(nodes, components)
        )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return the first row and ``copies`` count per distinct text, skipping texts without words."""
    first_row = F.min_by(
        F.struct(*signatures.columns), F.struct("sort_id", "node")
    ).alias("first")
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    return by_digest.agg(first_row, F.count("*").alias("copies")).select(
        "first.*", "copies"
    )


def _verify_clusters(
    clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Split candidate clusters into connected components using exact Jaccard similarity."""
    clustered = nodes.join(
        joins.materialize_with_join_hint(_with_roots(clusters)), "node"
    )
    weight = F.greatest("n_shingles", F.lit(_SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK))
    candidates = clustered.select(
        *IDENTITY_COLUMNS,
        "node",
        "sketch",
        F.col("root").alias("group"),
        weight.alias("weight"),
    )
    candidate_texts = joins.prefiltered_join(
        texts.select(*IDENTITY_COLUMNS, "text"),
        candidates,
        IDENTITY_COLUMNS,
        F.length("sketch"),
    )
    # Duplicate input rows each match in the join, so deduplicate by node.
    with scratch_table(candidate_texts.dropDuplicates(["node"])) as members:
        return link_within_groups(
            members.select("group", "node", "weight"),
            members.select("node", "sketch", "text"),
            similarity,
            _SHINGLES_PER_BLOCK,
        )


def _assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Assign a ``component_id`` to each text with exact or near duplicates.

    ``is_first`` marks the component's representative, which supplies that id.
    """
    joined = nodes.join(
        joins.materialize_with_join_hint(_with_roots(components)), "node", "left"
    )
    members = joined.filter("root IS NOT NULL OR copies > 1").select(
        "doc_id", "sort_id", "digest", "node", F.coalesce("root", "node").alias("root")
    )
    first_member = F.min(F.struct("sort_id", "digest", "doc_id")).alias("first")
    representatives = members.groupBy("root").agg(first_member)
    return joins.skew_safe_join(
        members, representatives, "root", spread_by="node", how="inner"
    ).selectExpr(
        "digest", "first.doc_id AS component_id", "digest = first.digest AS is_first"
    )


def _with_roots(components: DataFrame) -> DataFrame:
    return components.union(components.select("root").distinct().select("root", "root"))


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    hasher = MinHasher(similarity.percent)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingle_sets = [
            hash_shingles(text.as_py(), similarity.width) for text in batch["text"]
        ]
        bands, sketches = zip(*map(hasher.sign, shingle_sets))
        yield (
            batch.drop_columns("text")
            .append_column(
                "n_shingles", pa.array(np.fromiter(map(len, shingle_sets), np.int64))
            )
            .append_column("bands", pa.array(bands, pa.list_(pa.int64())))
            .append_column("sketch", pa.array(sketches, pa.binary()))
        )
