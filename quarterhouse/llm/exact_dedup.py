"""Exact deduplication behind a two-pass Bloom filter, in built-in functions only.

The first pass adds every text's hash to a counting Bloom filter. The cells that were hit twice
form a small bitmap, which the second pass tests each row against. A row that misses a bit is
certainly unique and passes straight through. Only the others are shuffled and compared.

The bitmap has a fixed greatest size. A corpus with more repeats than it can hold makes more rows
shuffle, but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.llm import joins
from quarterhouse.llm.corpus import select_texts, pack_row
from quarterhouse.sources.scratch import checkpoint

MAX_FILTER_BYTES = 128 << 20

_HASH_COLUMN = "text_sha256"
_NUM_PROBES = 3
_PAGE_BITS = (
    32768  # What bitmap_construct_agg builds. All probes of a hash fall on one page.
)
_COUNTING_PAGES = (
    1 << 32
)  # The counting filter is sparse, so its empty cells cost nothing.
_BITS_PER_SET_CELL = 8


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of identical texts the largest id stays, and a null id only if there is no other. Exactly one
    row of each group is ``kept``, also if that row is repeated. Null and empty texts are equal.
    """
    # The checkpoint fixes the serial numbers, which tell repeated rows apart.
    hashed = checkpoint(
        _hash_texts(docs).withColumn("serial", F.monotonically_increasing_id())
    )
    unique, suspects = split_by_duplicate_filter(hashed, max_filter_bytes)

    groups = suspects.groupBy(_HASH_COLUMN).agg(
        F.max(F.struct("doc_id", "serial")).alias("winner"),
        F.count("*").alias("group_size"),
    )
    compared = joins.skew_safe_join(
        suspects, groups, _HASH_COLUMN, spread_by="serial", how="inner"
    ).withColumns(
        {
            "keep_id": F.col("winner.doc_id"),
            "kept": F.col("serial") == F.col("winner.serial"),
        }
    )
    passed = unique.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", _HASH_COLUMN]
    return passed.select(columns).union(compared.select(columns))


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns: one per distinct text."""
    unique, suspects = split_by_duplicate_filter(
        _hash_texts(docs, pack_row()), max_filter_bytes
    )
    # Each task first reduces its own copies to one. The struct makes a null id comparable.
    winners = suspects.groupBy(_HASH_COLUMN).agg(
        F.max_by("row", F.struct("doc_id")).alias("row")
    )
    return unique.select("row").unionByName(winners.select("row")).select("row.*")


def split_by_duplicate_filter(
    hashed: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``text_sha256`` is certainly unique, and those where it may be repeated."""
    counting_page = F.pmod(F.xxhash64(_HASH_COLUMN), F.lit(_COUNTING_PAGES))
    bits = [
        F.pmod(F.xxhash64(_HASH_COLUMN, F.lit(probe)), F.lit(_PAGE_BITS))
        for probe in range(_NUM_PROBES)
    ]

    cells = hashed.select(
        counting_page.alias("page"), F.explode(F.array(*bits)).alias("bit")
    )
    hit_twice = checkpoint(
        cells.groupBy("page", "bit").count().filter("count > 1").drop("count")
    )
    wanted_bits = min(hit_twice.count() * _BITS_PER_SET_CELL, max_bytes * 8)
    pages = max(1, wanted_bits // _PAGE_BITS)
    bitmap = (
        hit_twice.withColumn("page", F.col("page") % pages)
        .repartition("page")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )

    all_set = sum(_get_bit(F.col("bitmap"), bit) for bit in bits).eqNullSafe(
        _NUM_PROBES
    )
    # The bitmap is at most max_bytes.
    tested = hashed.withColumn("page", counting_page % pages).join(
        F.broadcast(bitmap), "page", "left"
    )
    return (
        tested.filter(~all_set).select(hashed.columns),
        tested.filter(all_set).select(hashed.columns),
    )


def _hash_texts(docs: DataFrame, *more: Column) -> DataFrame:
    return (
        select_texts(docs, *more)
        .withColumn(_HASH_COLUMN, F.sha2("text", 256))
        .drop("text")
    )


def _get_bit(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
