"""Read and write a tokenized corpus as Huffman-encoded shards.

A token file folder contains three datasets. Each is stored as Parquet, so that Spark commits it
safely on any file system and a reader can seek to a ``doc_id``.

``code``
    ``id`` and ``bits``: the code length of each token ID in use, which defines the canonical code.
``shards``
    One record per document, sorted by ``doc_id``: its ``shard``, its ``position`` (token offset
    within the shard), ``n_tokens``, the encoded ``payload``, and ``checkpoints``, the bit offset
    of each block of 256 tokens. Each block can be decoded independently.
``index``
    ``shard`` and ``shard_start``, the number of tokens in all earlier shards. It is written last,
    so its presence marks the folder as complete.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterhouse.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    limit_arrow_batch_size,
    map_in_arrow,
    cache_per_worker,
    split_batches,
    concat_ranges,
)
from quarterhouse.llm.huffman import (
    IDS_PER_BLOCK,
    CanonicalCode,
    count_blocks,
    compute_code_lengths,
)
from quarterhouse.llm.word_cache import flatten_token_ids
from quarterhouse.sources.scratch import scratch_table

_CODE_SCHEMA = "id long, bits long"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"
_SHARD_SCHEMA = f"{_ENCODED_SCHEMA}, position long, shard int"
_INDEX_SCHEMA = "shard int, shard_start long"
_BATCH_BYTES = 2 << 20


def write_token_files(
    tokenized: DataFrame, folder: str, max_code_bits: int = 20
) -> None:
    """Write ``doc_id`` and ``ids`` to a new folder, using one Huffman code for the whole corpus.

    Every row is written, including duplicates. Rows are sorted by ``doc_id`` with nulls last, and
    ties are broken by payload hash. Empty input reads back as an empty DataFrame.
    """
    spark = tokenized.sparkSession
    rows = tokenized.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    with limit_arrow_batch_size(spark), _encode_documents(
        rows, folder, max_code_bits
    ) as encoded:
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("payload")]
        sorted_docs = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = map_in_arrow(
            sorted_docs, _add_positions, f"{_ENCODED_SCHEMA}, position long"
        )
        shards.withColumn("shard", F.spark_partition_id()).write.parquet(
            f"{folder}/shards"
        )

    # The unpartitioned window only processes one row per shard.
    shard_size = F.sum("n_tokens")
    shard_start = F.sum(shard_size).over(Window.orderBy("shard")) - shard_size
    index = (
        _read_shards(spark, folder)
        .groupBy("shard")
        .agg(shard_start.alias("shard_start"))
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    code_lengths = _collect_by_token_id(
        spark.read.schema(_CODE_SCHEMA).parquet(f"{folder}/code")
    ).astype(np.uint8)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    # The index has one row per shard, so it is small enough to broadcast.
    records = _read_shards(spark, folder).join(F.broadcast(index), "shard")
    return map_in_arrow(
        records.withColumn("start", F.col("shard_start") + F.col("position")),
        _decode,
        "doc_id long, start long, n_tokens long, ids binary",
        code=cache_per_worker(spark, CanonicalCode, code_lengths),
    )


@contextmanager
def _encode_documents(
    rows: DataFrame, folder: str, max_code_bits: int
) -> Iterator[DataFrame]:
    """Count tokens, write the code table, and yield the encoded documents (cheaper to sort)."""
    spark = rows.sparkSession
    with ExitStack() as stack:
        with scratch_table(rows) as staged_rows:
            counts = map_in_arrow(
                staged_rows.select("ids"), _count_ids, "id long, count long"
            )
            code_lengths = compute_code_lengths(
                _collect_by_token_id(counts.groupBy("id").sum("count")), max_code_bits
            )
            code = cache_per_worker(spark, CanonicalCode, code_lengths)
            scratch_context = scratch_table(
                map_in_arrow(staged_rows, _encode, _ENCODED_SCHEMA, code=code)
            )
            encoded = stack.enter_context(scratch_context)
        used_ids = np.flatnonzero(code_lengths)
        code_table = pa.table(
            {"id": used_ids, "bits": code_lengths[used_ids].astype(np.int64)}
        )
        spark.createDataFrame(code_table, _CODE_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/code"
        )
        yield encoded


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _collect_by_token_id(pairs: DataFrame) -> np.ndarray:
    """Collect (token ID, value) pairs into a dense array indexed by token ID."""
    ids, values = (column.to_numpy() for column in pairs.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _count_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for batch in split_batches(batches, "ids", _BATCH_BYTES):
        new_counts = np.bincount(
            flatten_token_ids(batch["ids"])[0], minlength=len(counts)
        )
        new_counts[: len(counts)] += counts
        counts = new_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode(batches: Batches, code: Callable[[], CanonicalCode]) -> Batches:
    for batch in split_batches(batches, "ids", _BATCH_BYTES):
        ids, bounds = flatten_token_ids(batch["ids"])
        data, byte_bounds, checkpoints = code().encode(ids, bounds)
        token_counts = np.diff(bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "checkpoints": pa.ListArray.from_arrays(
                    sizes_to_bounds(count_blocks(token_counts)), checkpoints
                ),
                "payload": to_binary_array(data, byte_bounds),
            }
        )


def _add_positions(batches: Batches) -> Batches:
    offset = 0
    for batch in batches:
        positions = offset + sizes_to_bounds(batch["n_tokens"].to_numpy())
        offset = positions[-1]
        yield batch.append_column("position", pa.array(positions[:-1]))


def _decode(batches: Batches, code: Callable[[], CanonicalCode]) -> Batches:
    for batch in split_batches(batches, "payload", _BATCH_BYTES // 4):
        data, byte_bounds = flatten_bytes(batch["payload"])
        token_counts = batch["n_tokens"].to_numpy()
        block_counts = pc.list_value_length(batch["checkpoints"]).to_numpy()
        bit_offsets = batch["checkpoints"].flatten().to_numpy() + 8 * byte_bounds[
            :-1
        ].repeat(block_counts)
        ids = code().decode(
            data, bit_offsets, concat_ranges(token_counts, block_counts, -IDS_PER_BLOCK)
        )
        metadata = batch.select(["doc_id", "start", "n_tokens"])
        yield metadata.append_column(
            "ids", to_binary_array(ids, sizes_to_bounds(token_counts))
        )
