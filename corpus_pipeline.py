"""Pipeline from raw documents to packed training sequences, built on the `ratehouse.llm` operators.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. Every stage except the last
preserves its input columns. Each stage's output is written to Parquet before the next one starts, so losing an
executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ratehouse.llm import (
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    tokenizing,
)
from ratehouse.llm.frames import StagingTables
from ratehouse.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_documents,
    tokenizer_path,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match no known language."""
    return language_id.keep_known_languages(
        docs, language_id.fit_language_filters(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence. Drop documents that become blank as a result."""
    deduplicated = line_dedup.dedup_lines(docs).where(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the first in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears at most twice."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their token IDs, into 2,048-token sequences."""
    chunks = tokenizing.tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack(chunks).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", resample_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's `documents`. The result is read from the session's checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    staging = StagingTables(spark)
    for _, stage in STAGES:
        docs = staging.advance(stage(spark, docs, sf_dir))
    return docs
