"""Lookups, ranks and running aggregates for skewed data.

A plain join or window sends all rows of a key to one task. These operators split hot keys:
lookups use salting, and ordered operations use range partitioning and then merge small
per-partition summaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse.sources.scratch import checkpoint

SEGMENT = "segment"

_SALT_COLUMN = "salt"
_NUM_SALTS = 4096
_MAX_BROADCAST_ROWS = 500_000
_MAX_BITMAP_WORDS = 1 << 22


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, adding a broadcast hint if it is small enough."""
    rows = checkpoint(rows)
    return F.broadcast(rows) if rows.count() <= _MAX_BROADCAST_ROWS else rows


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], or_a_few_more: bool = False
) -> DataFrame:
    """Filter ``rows`` during the scan to those whose key appears in the narrow ``keys_df``.

    A range predicate on the first key column skips most files if the data is sorted by it.
    Key sets too large to broadcast are hashed into a bounded bitmap (a single-hash Bloom filter).
    A shuffle join then removes the false positives, unless ``or_a_few_more`` allows them.
    """
    keys_df, leading_col = checkpoint(keys_df.select(*key)), F.col(key[0])
    # Cast to string so that bounds of any type round-trip through Python unchanged.
    bound_exprs = F.min(leading_col).cast("string"), F.max(leading_col).cast("string")
    key_count, *bounds = keys_df.agg(F.count("*"), *bound_exprs).first()
    low, high = (F.lit(bound).cast(keys_df.schema[0].dataType) for bound in bounds)
    in_range = rows.filter(leading_col.between(low, high))
    if key_count <= _MAX_BROADCAST_ROWS:
        return in_range.join(F.broadcast(keys_df), list(key), "left_semi")

    num_words = min(key_count // 2 + 1, _MAX_BITMAP_WORDS)
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index = F.expr(f"pmod({hash_sql} >> 6, {num_words})")
    bit_mask = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    with_bitmap = in_range.withColumn("word", word_index).join(
        F.broadcast(bitmap), "word"
    )
    candidates = with_bitmap.filter(f"bits & {bit_mask} != 0").drop("word", "bits")
    return (
        candidates if or_a_few_more else candidates.join(keys_df.distinct(), list(key))
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, salting the join key against skew.

    Lookup rows are replicated only for the salts that occur with their key, so a rare key needs
    just one copy. ``spread_by`` must be deterministic and vary within a hot key.
    """
    salted = _with_salt(rows, spread_by)
    replicated = salted.select(key, _SALT_COLUMN).distinct().join(table, key)
    return salted.join(replicated, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_group_minimum(
    rows: DataFrame, key: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the per-key minimum of ``value_col`` as column ``name``, salting keys by that value.

    Like ``salted_lookup``, this reads ``rows`` twice, so checkpoint an expensive input first.
    """
    salted = _with_salt(rows, value_col)
    min_per_salt = salted.groupBy(*key, _SALT_COLUMN).agg(F.min(value_col).alias(name))
    min_per_key = min_per_salt.withColumn(
        name, F.min(name).over(Window.partitionBy(*key))
    )
    return salted.join(min_per_key, [*key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def partition_into_segments(
    rows: DataFrame, *order: Column | str, count: int | None = None
) -> DataFrame:
    """Range-partition rows into similarly sized segments, adding the partition ID as ``segment``.

    Range bounds are sampled, so the result is checkpointed to keep them consistent across uses,
    even after executor loss. If ``count`` is omitted, Spark chooses the number of partitions.
    """
    partitioned = (
        rows.repartitionByRange(count, *order)
        if count
        else rows.repartitionByRange(*order)
    )
    return checkpoint(partitioned.withColumn(SEGMENT, F.spark_partition_id()))


def filter_boundary_keys(segments: DataFrame, key: str) -> DataFrame:
    """Keep the rows of each segment's first and last key, the only keys that can span segments."""
    boundaries = segments.groupBy(SEGMENT).agg(
        F.explode(F.array(F.min(key), F.max(key))).alias(key)
    )
    # Safe to broadcast: two rows per shuffle partition, regardless of data volume.
    return segments.join(F.broadcast(boundaries), [SEGMENT, key], "left_semi")


def with_preceding_max(
    rows: DataFrame, key: str, order: Sequence[str], **values: Column | str
) -> DataFrame:
    """Add the per-key running maximum of each of ``values``, excluding the current row.

    ``order`` must be unique within each key, and the key must not be null.
    """
    segments = partition_into_segments(rows, key, *order)
    frame = (Window.unboundedPreceding, -1)
    segment_window = Window.partitionBy(key).orderBy(SEGMENT).rowsBetween(*frame)
    row_window = Window.partitionBy(key, SEGMENT).orderBy(*order).rowsBetween(*frame)
    prior_segment_max = (
        filter_boundary_keys(segments, key)
        .groupBy(key, SEGMENT)
        .agg(
            *[
                F.max(F.max(value)).over(segment_window).alias(name)
                for name, value in values.items()
            ]
        )
    )
    # Safe to broadcast: at most two rows per shuffle partition, one for each boundary key.
    return segments.join(
        F.broadcast(prior_segment_max), [key, SEGMENT], "left"
    ).withColumns(
        {
            name: F.greatest(name, F.max(value).over(row_window))
            for name, value in values.items()
        }
    )


def with_rank(
    rows: DataFrame, order: Sequence[Column | str], key: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number (``place``) and ``group_size``, per non-null key or globally.

    Each task numbers one sorted range partition. Only the partition sizes are combined to
    compute the offsets.
    """
    numbered = checkpoint(
        rows.repartitionByRange(*key, *order)
        .sortWithinPartitions(*key, *order)
        .withColumns(
            {SEGMENT: F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    key_window = Window.partitionBy(*key)
    segment_sizes = numbered.groupBy(*key, SEGMENT).agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offsets = segment_sizes.select(
        *key,
        SEGMENT,
        (F.sum("size").over(key_window.orderBy(SEGMENT)) - F.col("last_serial")).alias(
            "shift"
        ),
        F.sum("size").over(key_window).alias("group_size"),
    )
    # There is one offset per shuffle partition, plus one per key.
    offsets = broadcast_if_small(offsets) if key else F.broadcast(offsets)
    with_offsets = numbered.join(offsets, [*key, SEGMENT])
    return with_offsets.select(
        *rows.columns, F.expr("serial + shift AS place"), "group_size"
    )


def _with_salt(rows: DataFrame, spread_by: Column | str) -> DataFrame:
    return rows.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS))
    )
