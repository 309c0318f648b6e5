"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return rows of ``docs``. See ``quarterhouse.llm`` for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhouse.llm import (
    exact_dedup,
    near_dedup,
    packing,
    queries,
    substring_dedup,
    toxicity,
)
from quarterhouse.llm.corpus import DOCUMENTS
from quarterhouse.sources.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled subset and drop documents scoring 0.3 or higher."""
    model = toxicity.fit_toxicity(docs, queries.read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of five-word shingles. Rows with no words are kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 100-byte passages. All rows are kept, even if left empty."""
    return substring_dedup.drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    tokenizer_file = queries.tokenizer_path(queries.WORD_TOKENIZER)
    packed = packing.pack_documents(docs, tokenizer_file, queries.PACKING_END_ID)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage writes Parquet to ``<output_dir>/<stage name>``. ``output_dir`` defaults to a new
    shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = DOCUMENTS.read_for_parsing(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
