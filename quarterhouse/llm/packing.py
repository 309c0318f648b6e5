"""Pack documents into fixed-capacity sequences, splitting only those that exceed the capacity.

A single plan for the whole corpus is computed from the length histogram (``packing_plan``). Each
piece is then assigned a slot in that plan by its rank among pieces of the same length.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse.llm.batches import (
    to_binary_array,
    limit_arrow_batch_size,
    concat_ranges,
)
from quarterhouse.llm.corpus import pack_row
from quarterhouse.llm.packing_plan import PackingPattern, plan_sequences
from quarterhouse.llm.tokenization import tokenize
from quarterhouse.llm.word_cache import flatten_token_ids
from quarterhouse.sources.scratch import checkpoint

SEQUENCE_CAPACITY = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)
_PIECES_PER_SALT = 64
_MAX_SALTS = 1 << 14


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return the output of ``split_into_pieces`` with ``sequence_id`` and ``offset`` added."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_file, end_id, capacity), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (offset in the document), ``length`` and ``ids`` for
    each piece. Every input row produces its own pieces, including duplicates and rows with a null
    id. An empty text produces one piece containing only ``end_id``.
    """
    return tokenize(
        docs,
        tokenizer_file,
        end_id,
        partial(_split_encoded_batch, capacity=capacity),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length
    are assigned to slots in a deterministic order, based on a hash of the whole row.
    """
    spark = pieces.sparkSession
    length = F.col("length").cast("long")
    with limit_arrow_batch_size(spark):
        checkpointed = checkpoint(
            pieces.select(length, F.xxhash64("*").alias("key"), pack_row())
        )
    # Map invalid lengths to 0 so that at most capacity + 1 rows are collected to the driver.
    valid_length = F.when(length.between(1, capacity), length).otherwise(0)
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )
    # Safe to broadcast: with a few patterns per distinct length, capacity bounds the slot count.
    assigned = (
        _rank_within_length(checkpointed, histogram)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("offset + (rank - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and the ``offsets`` where attention must reset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    Frequent lengths are salted to avoid skew. Each salt's ranks are offset by the total row count
    of the preceding salts.
    """
    salt_counts = np.ones(max(histogram, default=0) + 1, np.int64)
    for length, count in histogram.items():
        salt_counts[length] = min(1 + count // _PIECES_PER_SALT, _MAX_SALTS)
    salts_by_length = F.from_json(F.lit(str(salt_counts.tolist())), "array<long>")
    salted = pieces.withColumn("salt", F.pmod("key", salts_by_length[F.col("length")]))
    row_count = F.count("*")
    rank_offset = (
        F.sum(row_count).over(Window.partitionBy("length").orderBy("salt")) - row_count
    )
    offsets = salted.groupBy("length", "salt").agg(rank_offset.alias("earlier"))
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("key")
    )
    joined = salted.join(offsets.hint("shuffle_hash"), ["length", "salt"])
    return joined.withColumn("rank", F.col("earlier") + local_rank - 1)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its rank range and starting sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            rank_range = (
                next_rank[length],
                next_rank[length] + per_sequence * n_sequences,
            )
            slots.append((length, *rank_range, per_sequence, first_sequence, offset))
            next_rank[length] = rank_range[1]
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _split_encoded_batch(encoded: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    ids, doc_bounds = flatten_token_ids(encoded["ids"])
    piece_counts = -(-np.diff(doc_bounds) // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_bounds = np.append(
        concat_ranges(doc_bounds[:-1], piece_counts, capacity), len(ids)
    )
    starts = piece_bounds[:-1] - doc_bounds[doc_indices]
    return pa.record_batch(
        {
            "doc_id": encoded["doc_id"].take(doc_indices),
            "piece": (starts // capacity).astype(np.int32),
            "start": starts,
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids, piece_bounds),
        }
    )
