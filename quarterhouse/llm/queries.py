"""Queries that run each operator on a data directory's full corpus with production settings.

Queries return digests in place of output texts or token ids so that runs are cheap to compare.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhouse.llm import (
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    sentence_pieces,
    substring_dedup,
    token_counts,
    token_files,
    toxicity,
)
from quarterhouse.llm.corpus import DOCUMENTS, LABELS
from quarterhouse.llm.tokenization import tokenize
from quarterhouse.llm.word_cache import ID_TYPE
from quarterhouse.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 2
PACKING_END_ID = 0


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out for evaluation and excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LABELS.read(spark, data_dir).filter(~is_held_out())


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, read it back and summarize each document."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    folder = folder or new_scratch_path(spark)
    tokenized = tokenize(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), FILE_END_ID
    )
    token_files.write_token_files(tokenized, folder)
    reloaded = token_files.read_token_files(spark, folder)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and summarize each cleaned document."""
    cleaned = line_dedup.deduplicate_lines(DOCUMENTS.read_for_parsing(spark, data_dir))
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each token length's document count, quantile and tokens retained if truncated to it."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    return token_counts.length_histogram(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes and summarize each cleaned document."""
    cleaned = substring_dedup.find_repeated_passages(
        DOCUMENTS.read_for_parsing(spark, data_dir)
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token training sequence."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(docs, tokenizer_file, PACKING_END_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    round_tripped = sentence_pieces.encode_and_decode(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return round_tripped.select(
        "doc_id",
        F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity on four-word shingles."""
    return near_dedup.find_near_duplicates(
        DOCUMENTS.read_for_parsing(spark, data_dir), shingle_words=4
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the group's retained document."""
    return exact_dedup.find_exact_duplicates(DOCUMENTS.read(spark, data_dir))
