"""Language identification using bit-sliced Bloom filters of each language's typical character n-grams.

Each language has a Bloom filter, and all filters share the same hash functions. Every cell stores one bit per
language, so the bitwise AND of an n-gram's cells gives the set of languages that contain it. A text is assigned the
language that matches the most of its n-grams, after correcting for each filter's false positive rate.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
)

from ratehouse.llm import arrays
from ratehouse.llm.frames import StagingTables, row_struct

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)

# These limit the model size to 512 KB per eight languages and 64 MB in total.
CELL_BITS = 19
MAX_LANGUAGES = 1024

NUM_HASH_FUNCTIONS = 3
BATCH_BYTES = 256 << 10
MAX_PENDING_COUNTS = 1_000_000

BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageFilters(NamedTuple):
    """Bloom filters for `languages`, most frequent first. Language i is bit i % 8 in row i // 8 of `cells`."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    labelled_docs: DataFrame, min_freq: float = 5e-6, min_ratio: float = 0.2
) -> LanguageFilters:
    """Build the Bloom filters from the n-gram counts of all rows with a `lang` and a `text` containing a letter.

    A Bloom filter only records membership, and in a large corpus every language includes text from every other. An
    n-gram is therefore added only if its relative frequency in the language is at least `min_freq`, which also bounds
    the number of n-grams, and at least `min_ratio` times its highest relative frequency in any language.

    Duplicate rows are all counted. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    training_docs = labelled_docs.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    partial_counts = training_docs.mapInArrow(
        _count_ngrams, "lang string, gram bigint, uses bigint"
    )
    with StagingTables(labelled_docs.sparkSession) as staging:
        counts = staging.hold(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        languages = [
            row.lang
            for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"There are more than {MAX_LANGUAGES} distinct values of lang."
            )
        frequencies = counts.join(broadcast(totals), "lang").selectExpr(
            "lang", "gram", "uses / total AS share"
        )
        frequent_ngrams = frequencies.where(col("share") >= min_freq)
        ratios = frequent_ngrams.selectExpr(
            "*", "share / max(share) OVER (PARTITION BY gram) AS ratio"
        )
        typical_ngrams = ratios.where(col("ratio") >= min_ratio)
        profiles = (
            typical_ngrams.groupBy("lang")
            .agg(collect_list("gram").alias("grams"))
            .toArrow()
        )

    cells = np.zeros((-(-len(languages) // 8), 1 << CELL_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang, ngrams in zip(profiles["lang"].to_pylist(), profiles["grams"]):
        lang_idx = languages.index(lang)
        cell_indices = np.unique(
            np.concatenate(
                list(_iter_cell_indices(ngrams.values.to_numpy().view(np.uint64)))
            )
        )
        cells[lang_idx // 8, cell_indices] |= 1 << lang_idx % 8
        fill_ratios[lang_idx] = len(cell_indices) / (1 << CELL_BITS)
    return LanguageFilters(languages, cells, fill_ratios**NUM_HASH_FUNCTIONS)


def predict_language(
    spark: SparkSession, filters: LanguageFilters, text: Column | str = "text"
) -> Column:
    """Return a struct of the full text's predicted `lang` and its `score`, the fraction of n-grams that match it.

    Only letters are considered, case-insensitively. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model has no languages. Ties go to the language with the most training text.
    """
    broadcast_filters = spark.sparkContext.broadcast(tuple(filters))

    @arrow_udf("struct<lang: string, score: double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches([pa.record_batch({"text": texts})], BATCH_BYTES)
        return pa.concat_arrays(
            [
                _predict(LanguageFilters(*broadcast_filters.value), batch["text"])
                for batch in batches
            ]
        )

    return predict_udf(text)


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows that score at least `min_score` for a known language, filling a null `lang` with the prediction.

    Rows without letters are dropped. If the model has no languages, nothing can be scored, so all other rows are kept.
    """
    if not filters.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    # The generator stops Spark from evaluating the UDF twice, once for the filter and once for the projection.
    scored = docs.select(
        row_struct(docs), inline(array(predict_language(docs.sparkSession, filters)))
    )
    known = scored.where((col("lang") != UNDETERMINED) & (col("score") >= min_score))
    return known.select(
        col("row").withField("lang", coalesce("row.lang", "lang")).alias("row")
    ).select("row.*")


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words delimited by single spaces.

    Returns the concatenated code points, the text offsets, and a mask of the texts that contain a letter.
    """
    strings = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).fill_null(b"").tolist()
    ]
    offsets = arrays.lengths_to_offsets(
        np.array([len(text) for text in strings], np.int64)
    )
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    alphabet = np.flatnonzero(np.bincount(codepoints))
    char_map = np.full(alphabet[-1] + 1, arrays.SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for codepoint in alphabet.tolist():
        category = unicodedata.category(chr(codepoint))[0]
        if category in "LM":
            char_map[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    has_letter = np.logical_or.reduceat(is_letter[codepoints], offsets[:-1])
    codepoints = char_map[codepoints]
    keep_mask = codepoints != arrays.SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return (
        codepoints[keep_mask],
        arrays.lengths_to_offsets(
            np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        ),
        has_letter,
    )


def _iter_ngram_hashes(
    codepoints: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and per-text counts for each n-gram size, excluding n-grams that cross a text boundary."""
    lengths = np.diff(offsets)
    for size in NGRAM_SIZES:
        counts = np.maximum(lengths - size + 1, 0)
        is_valid_start = np.ones(len(codepoints), bool)
        is_valid_start[
            arrays.concat_ranges(offsets[:-1] + counts, lengths - counts)
        ] = False
        hashes = arrays.ngram_hashes(codepoints, size)
        yield hashes[is_valid_start[: len(hashes)]], counts


def _iter_cell_indices(ngram_hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the Bloom filter cell index of every n-gram, one array per hash function."""
    mixed = arrays.mix64(ngram_hashes).view(np.int64)
    for hash_idx in range(NUM_HASH_FUNCTIONS):
        yield mixed >> (hash_idx * CELL_BITS) & ((1 << CELL_BITS) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, pre-aggregating within the task and flushing at `MAX_PENDING_COUNTS` rows."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return (
            totals.select(["lang", "gram", "uses_sum"])
            .rename_columns(["lang", "gram", "uses"])
            .to_batches()
        )

    pending: list[pa.Table] = []
    for batch in arrays.split_batches(
        (batch.sort_by("lang") for batch in batches), 4 * BATCH_BYTES
    ):
        for lang in batch["lang"].unique():
            codepoints, offsets, has_letter = _normalize_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for hashes, _ in (
                _iter_ngram_hashes(codepoints, offsets) if has_letter.any() else ()
            ):
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                pending.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "uses": counts,
                        }
                    )
                )
        if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _predict(filters: LanguageFilters, texts: pa.Array) -> pa.StructArray:
    codepoints, offsets, has_letter = _normalize_texts(texts)
    hits = np.zeros((len(texts), 8 * len(filters.cells)))
    totals = np.zeros((len(texts), 1))
    for hashes, counts in _iter_ngram_hashes(codepoints, offsets):
        cell_indices, bin_offsets = list(_iter_cell_indices(hashes)), np.repeat(
            256 * np.arange(len(texts)), counts
        )
        for row, cells in enumerate(filters.cells):
            masks = np.bitwise_and.reduce([cells[indices] for indices in cell_indices])
            histogram = np.bincount(
                bin_offsets + masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, 8 * row : 8 * row + 8] += histogram @ BITS_OF_BYTE
        totals[:, 0] += counts
    fp_rates = filters.false_positive_rates
    scores = (
        (hits[:, : len(fp_rates)] / np.maximum(totals, 1) - fp_rates) / (1 - fp_rates)
    ).clip(0, 1)
    # The last column is the `UNDETERMINED` fallback, selected only when there is no candidate language.
    scores = np.column_stack(
        [np.where(has_letter[:, None], scores, -1), np.zeros(len(texts))]
    )
    labels = pa.array([*filters.languages, UNDETERMINED]).take(scores.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores.max(axis=1))], ["lang", "score"]
    )
