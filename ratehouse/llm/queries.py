"""Queries that run each operator with production settings on a dataset's full `documents` or `embeddings` table.

The operators return texts, spans and token ids. These queries reduce them to counts and digests that are easy to
store and to compare between runs. Tokenizer files are loaded from the directory set in `TOKENIZER_DIR`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratehouse.llm import (
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    substring_dedup,
    suffix_dedup,
    token_counts,
    tokenizing,
)
from ratehouse.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
IS_SEARCH_QUERY = "vec_id % 100 = 0"
UNITS_REMOVED = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the dataset's `documents` table."""
    return spark.read.parquet(table_path(sf_dir, "documents"))


def read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the dataset's `embeddings` table."""
    return spark.read.parquet(table_path(sf_dir, "embeddings"))


def tokenizer_path(name: str) -> str:
    """Return the path of the named tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in duplicated passages of 35 or more words, and hash the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(read_documents(spark, sf_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", UNITS_REMOVED, "sha2(text, 256) AS kept_sha256"
    )


def copied_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings found in an earlier document, and hash the remaining bytes."""
    cleaned = suffix_dedup.remove_copied_bytes(read_documents(spark, sf_dir))
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        UNITS_REMOVED,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return near_dedup.near_duplicate_groups(read_documents(spark, sf_dir))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.95 or higher, its connected component, and a keep flag."""
    return embedding_dedup.link_near_duplicates(read_embeddings(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    index = neighbours.build_index(read_embeddings(spark, sf_dir))
    return neighbours.nearest_neighbours(
        index, index.rows.where(IS_SEARCH_QUERY)
    ).orderBy("query_id", "rank")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's lines that are exact or near duplicates of an earlier line, and hash the remaining text."""
    cleaned = line_dedup.dedup_lines(read_documents(spark, sf_dir))
    return cleaned.selectExpr(
        "row.doc_id",
        "n_lines",
        "n_removed",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    counts = token_counts.count_tokens(
        read_documents(spark, sf_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is held out from training to measure accuracy."""
    docs = read_documents(spark, sf_dir).selectExpr(
        "doc_id", "text", "lang", f"{IS_HELD_OUT} AS held_out"
    )
    filters = language_id.fit_language_filters(docs.where("NOT held_out"))
    predictions = docs.withColumn("found", language_id.predict_language(spark, filters))
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix sized at 150% of the corpus, with source weights cycling 3, 1, 2."""
    plan = mixing.plan_mix(read_documents(spark, sf_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's position and token id checksum."""
    pieces = tokenizing.tokenize_into_pieces(
        read_documents(spark, sf_dir),
        tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return packing.pack(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )
