"""Source mixing to target weights, using weighted sampling without replacement. Runs entirely in the JVM.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled following Efraimidis and
Spirakis (2006): each document gets an exponentially distributed key divided by its quality, and documents are selected
in key order until their cumulative size reaches the budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from ratehouse.llm.frames import WORD_PATTERN, StagingTables, materialize, row_struct
from ratehouse.operators.joins import lookup
from ratehouse.operators.keys import with_row_number

# Matches runs of ASCII symbols that are common in tables, code and spam but rare in prose.
SYMBOL_RUN_PATTERN = r"[#$%&*+<=>@\\^_`{|}~]+"

MIN_QUALITY = 0.01


def prose_quality(text: Column, word_count: Column) -> Column:
    """Score text by its symbol-to-word ratio: 1 for plain prose, falling to 0.5 at one symbol run per five words."""
    return 1 / (
        1
        + 5 * regexp_count(text, lit(SYMBOL_RUN_PATTERN)) / greatest(word_count, lit(1))
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix. Requires `doc_id`, `text` and `source` columns.

    A budget of `share` times the corpus word count is allocated to sources by `weights`. Each source is capped at
    `max_epochs` times its own word count, and the excess is redistributed. `weights` is either a mapping from source
    to weight (0 for unlisted sources) or a sequence cycled over the sources in code point order, nulls last. `quality`
    is an expression over `docs` that defaults to `prose_quality`; null, NaN and values below `MIN_QUALITY` are treated
    as `MIN_QUALITY`.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies`, `taken` (words
    sampled) and `draw` (a seeded hash identifying the document). Documents are never split, so a source misses its
    target by at most half a document. The result depends on the seed and the rows, not on their order or partitioning.

    - A null source is treated as a separate source, and a null `doc_id` as a regular id.
    - A null, empty or blank text has size 0 and is never sampled. Long texts are counted in full.
    - Rows are deduplicated on `doc_id`, `source` and `text`. Ties on the sampling key are broken by `doc_id`.
    """
    with_size = docs.select(
        "doc_id",
        "source",
        "text",
        _sampling_hash(seed),
        lit(quality).cast("double").alias("quality"),
    ).withColumn(
        "size", coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    )
    quality_score = (
        prose_quality(col("text"), col("size")) if quality is None else col("quality")
    )
    scored = with_size.withColumn(
        "quality", greatest(nanvl(quality_score, lit(0.0)), lit(MIN_QUALITY))
    )
    # Wrap the source in a one-element array to make it a null-safe join key.
    by_document = scored.groupBy("doc_id", "draw", array("source").alias("source"))
    doc_stats = materialize(
        by_document.agg(F.max("size").alias("size"), F.max("quality").alias("quality"))
    )

    keyed = lookup(
        doc_stats, _source_targets(doc_stats, weights, share, max_epochs), ["source"]
    ).withColumn(
        "key", expr(f"-ln((shiftrightunsigned(draw, 12) + 0.5D) / {2**52}D) / quality")
    )
    with_epochs = _with_cumulative_words(keyed).selectExpr(
        "*", "floor(try_divide(target, source_size)) AS epochs"
    )
    fits_budget_sql = "words_before + size / 2 < target - epochs * source_size"
    with_copies = with_epochs.selectExpr(
        "*", f"if(size = 0, 0, epochs + int({fits_budget_sql})) AS copies"
    )
    return with_copies.selectExpr(
        "doc_id",
        "source[0] AS source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
        "draw",
    )


def mix_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """Build the mixed dataset by repeating each document's full row as many times as `plan_mix` specifies."""
    plan = plan_mix(docs, seed=seed, **options).where("copies > 0")
    keyed = docs.select(
        row_struct(docs), array("doc_id").alias("id"), _sampling_hash(seed)
    )
    dedup_window = Window.partitionBy("id", "draw").orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduplicated = keyed.withColumn("repeat", row_number().over(dedup_window)).where(
        "repeat = 1"
    )
    sampled = deduplicated.join(
        plan.selectExpr("array(doc_id) AS id", "draw", "copies"), ["id", "draw"]
    )
    return sampled.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text").alias(
        "draw"
    )


def _source_targets(
    doc_stats: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's target word count. The number of sources is unbounded, so only totals are collected."""
    totals = doc_stats.groupBy("source").agg(
        expr("sum(size) AS source_size"),
        expr("count(*) AS documents"),
        expr("avg(quality) AS mean_quality"),
    )
    with StagingTables(doc_stats.sparkSession) as staging:
        sources = staging.hold(
            _with_weights(totals, weights).withColumn(
                "cap", col("source_size") * float(max_epochs)
            )
        )
        scale = _words_per_weight(sources, share)
        return materialize(
            sources.withColumn("target", least(col("weight") * scale, "cap")).drop(
                "weight", "cap"
            )
        )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source")[0].eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_row_number(
        sources, [col("source")[0].asc_nulls_last()], "rank", after=-1
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[col("rank") % len(weights)]).drop(
        "rank"
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Compute the word budget per unit of weight, redistributing the excess until no more sources hit their cap."""
    scale = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * scale
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_scale = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale


def _with_cumulative_words(keyed: DataFrame) -> DataFrame:
    """Add `words_before`, the cumulative word count of documents in the same source with smaller keys.

    A source of n documents is split into about sqrt(n) key ranges, which the exponential distribution fills evenly. One
    window runs within each range and another over the range totals, so no task processes an entire source.
    """
    bucketed = keyed.withColumn(
        "key_range", expr("floor(-expm1(-key * mean_quality) * sqrt(documents))")
    )
    range_totals = bucketed.groupBy("source", "key_range").agg(
        F.sum("size").alias("words")
    )
    range_offsets = range_totals.selectExpr(
        "source",
        "key_range",
        "sum(words) OVER (PARTITION BY source ORDER BY key_range) - words AS earlier",
    )
    running_total_sql = (
        "sum(size) OVER (PARTITION BY source, key_range ORDER BY key, doc_id, draw)"
    )
    return bucketed.join(range_offsets, ["source", "key_range"]).selectExpr(
        "*", f"earlier + {running_total_sql} - size AS words_before"
    )
