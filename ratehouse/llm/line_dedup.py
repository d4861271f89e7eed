"""Corpus-wide removal of exact and near-duplicate lines. Runs entirely in the JVM.

Each line gets a MinHash signature over all its character shingles. Lines that match in an LSH band are candidates, and
a candidate pair is linked if its exact Jaccard similarity meets the threshold. Only the first occurrence in each
connected component is kept.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, row_number, struct, xxhash64

from ratehouse.llm.arrays import GOLDEN_GAMMA
from ratehouse.llm.banding import (
    COMPONENTS_PER_LONG,
    Comparison,
    find_colliding_nodes,
    find_similar_groups,
)
from ratehouse.llm.frames import (
    DOC_ORDER,
    StagingTables,
    materialize,
    sql_let,
    row_struct,
)
from ratehouse.llm.overlap_bounds import BITMAP_LONGS
from ratehouse.llm.union_find import with_roots
from ratehouse.operators.joins import lookup
from ratehouse.session import override_setting

# Number of shingles hashed per row in generated code. Their minima are computed in registers, so the aggregation
# buffer is updated only once per row. Must be a power of two.
SHINGLES_PER_ROW = 16

# Number of a line's prefilter bins per aggregation group. An extra group costs far more than an extra column.
BINS_PER_GROUP = 4

# Characters trimmed from both ends of a line, escaped for SQL.
WHITESPACE_CHARS = (" ", r"\t", r"\r")

# A hash of the text distinguishes documents that share an id.
DOCUMENT_KEY = (f"{DOC_ORDER} AS doc_order", "hash(text) AS variant")
POSITION_COLUMNS = ["doc_order", "variant", "n"]


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings. Lines match if the Jaccard similarity of their shingle sets is at least `threshold`.

    `shingle` is the shingle length in characters. Eight bands of four rows give a candidate recall of 98.5% at
    similarity 0.8, 99.7% at 0.85 and 99.98% at 0.9.
    """

    threshold: float = 0.8
    shingle: int = 8
    bands: int = 8
    rows_per_band: int = 4


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents.

    Returns, for each input row, the original `row` as a struct, `n_lines`, `n_removed` and the deduplicated `text`.

    Lines are split on U+000A and compared after trimming spaces, tabs and carriage returns. The first occurrence in
    the document with the smallest `doc_id` (nulls last) is kept. Exact duplicates are detected by a 64-bit hash, with
    a false positive rate of one in 100 million at 300 billion lines.

    - Blank lines are always kept. A line shorter than a shingle only matches its exact duplicates.
    - A null text stays null and has no lines. Texts and lines are never truncated.
    - Rows with the same `doc_id` and `text` are treated as one document and all get the same result.
    """
    distinct_lines = _distinct_lines(docs)
    with StagingTables(docs.sparkSession) as staging:
        # The buckets are read twice. Repartitioning lets Spark reuse the shuffle instead of recomputing them.
        colliding = find_colliding_nodes(
            _band_buckets(distinct_lines, similarity).repartition(xxhash64("node"))
        )
        with_collisions = distinct_lines.join(colliding, "node", "left")
        with _high_cardinality_conf(docs.sparkSession):
            lines = staging.hold(
                with_collisions.withColumn(
                    "text", expr("if(centrality IS NULL, NULL, text)")
                )
            )
        candidates = staging.hold(
            _with_prefilter_columns(lines.where("centrality IS NOT NULL"), similarity)
        )
        roots = find_similar_groups(candidates, _build_comparison(similarity), staging)

        first_occurrences = (
            with_roots(candidates, roots)
            .groupBy("root")
            .agg(F.min(struct(*POSITION_COLUMNS)).alias("first"))
        )
        kept_positions = first_occurrences.select("first.*").union(
            lines.where("centrality IS NULL").select(*POSITION_COLUMNS)
        )
        return _filter_lines(
            docs,
            materialize(
                kept_positions.groupBy("doc_order", "variant").agg(
                    collect_list("n").alias("firsts")
                )
            ),
        )


@contextmanager
def _high_cardinality_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for tasks with far more keys than the aggregation fast hash map holds by default.

    Also lets AQE replace a sort-merge join with a shuffled hash join when every partition of one side is small enough.
    """
    partition_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    with (
        override_setting(
            spark, "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20"
        ),
        override_setting(
            spark, "spark.sql.codegen.aggregate.map.twolevel.partialOnly", "false"
        ),
        override_setting(
            spark,
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
            partition_size,
        ),
    ):
        yield


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the `text` and first position of each distinct non-blank line. Tasks deduplicate before the shuffle."""
    exploded = docs.selectExpr(*DOCUMENT_KEY, "text").selectExpr(
        "doc_order", "variant", "posexplode(split(text, '\\n')) AS (n, text)"
    )
    trimmed = exploded.withColumn("text", expr(_trim_sql("text")))
    lines = trimmed.where("text != ''").selectExpr("*", "xxhash64(text) AS node")
    ranked = lines.withColumn(
        "copy", row_number().over(Window.partitionBy("node").orderBy(*POSITION_COLUMNS))
    )
    return ranked.where("copy = 1").drop("copy")


def _trim_sql(line: str) -> str:
    """Build SQL that trims a line. `btrim` decodes the whole line, so it only runs on the few lines that need it."""
    is_padded = " OR ".join(
        f"{func}({line}, '{char}')"
        for func in ("startswith", "endswith")
        for char in WHITESPACE_CHARS
    )
    return f"if({is_padded}, btrim({line}, '{''.join(WHITESPACE_CHARS)}'), {line})"


def _band_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return (`node`, `buckets`), with one LSH bucket per band of each line's MinHash signature.

    Each permutation rehashes the shingle hashes with its own 64-bit seed. This makes the minima independent, so a
    pair's band collision probability depends on its similarity and not on its shingle count.

    Each row of shingles is compared with the minima of the line's initial shingles. Few hashes are smaller than those,
    so branch prediction almost always succeeds, and the result is still the true minimum over the whole line.

    UTF-16 allows a shingle to be sliced out without scanning the preceding text. As a result, a character above U+FFFF
    counts as two here, though not during pair verification.
    """
    num_perm = similarity.bands * similarity.rows_per_band
    offsets = range(0, 2 * SHINGLES_PER_ROW, 2)

    def shingle_columns_sql(start: str) -> list[str]:
        # Starts and offsets have no bits in common, so `|` adds them without the overflow check of `+`.
        return [
            f"xxhash64(substring(characters, least({start} | {i}, last), {2 * similarity.shingle})) AS shingle_{i}"
            for i in offsets
        ]

    def permute_sql(permutation: int) -> str:
        seed = (permutation + 1) * int(GOLDEN_GAMMA) % 2**64 - 2**63
        return ", ".join(f"xxhash64(shingle_{i} ^ {seed}L)" for i in offsets)

    def bucket_sql(band: int) -> str:
        return f"xxhash64({band}, {', '.join(f'minimum_{i}' for i in range(band, num_perm, similarity.bands))})"

    encoded = lines.selectExpr(
        "node", "encode(text, 'UTF-16LE') AS characters"
    ).selectExpr(
        "*", f"greatest(length(characters) - {2 * similarity.shingle - 1}, 1) AS last"
    )
    # Repeating each minimum makes codegen give it its own method. A single method would be too large for the JVM to compile.
    initial_minima = encoded.selectExpr("*", *shingle_columns_sql("1")).selectExpr(
        *encoded.columns,
        *(
            f"least({permute_sql(i)}) & least({permute_sql(i)}) AS opening_{i}"
            for i in range(num_perm)
        ),
    )
    starts_sql = f"sequence({offsets.stop + 1}, greatest(last, {offsets.stop + 1}), {offsets.stop})"
    shingles = initial_minima.selectExpr(
        "*", f"explode({starts_sql}) AS start"
    ).selectExpr("*", *shingle_columns_sql("start"))
    minima_sql = (
        f"min(least(opening_{i}, {permute_sql(i)})) AS minimum_{i}"
        for i in range(num_perm)
    )
    signatures = shingles.groupBy("node").agg(*map(expr, minima_sql))
    return signatures.selectExpr(
        "node",
        f"array({', '.join(map(bucket_sql, range(similarity.bands)))}) AS buckets",
    )


def _with_prefilter_columns(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Add the prefilter columns `length` (shingle count), `bitmap` and `sketch`.

    Shingles are hashed into bins, one per long of the bitmap. Each shingle sets a bit in its bin, and each bin's
    minimum hash supplies one component of the sketch.

    All three are null for a line that shares each of its buckets with only one other line. Prefiltering it would cost
    as much as verifying a pair, so its few pairs are verified directly.
    """
    high_collision_lines = lines.where("centrality > 2 * size(buckets)")
    encoded = high_collision_lines.repartition("node").selectExpr(
        "node", "encode(text, 'UTF-32') AS characters"
    )
    shingles = encoded.selectExpr(
        "*", f"explode({_shingle_starts_sql(similarity)}) AS start"
    ).selectExpr("node", f"{_shingle_hash_sql(similarity)} AS shingle")
    bins = range(BINS_PER_GROUP)
    binned = shingles.selectExpr(
        "node",
        f"int((shingle & {BITMAP_LONGS - 1}) DIV {BINS_PER_GROUP}) AS group",
        f"shiftleft(1L, int(shingle & {BINS_PER_GROUP - 1})) AS bin",
        "int((shingle >> 16) & 63) AS bit",
        "shingle >> 24 AS rank",
    )
    # Branchless arithmetic on the bin flag is much faster than an unpredictable branch. For the minimum,
    # subtracting the shifted flag puts the bin's own ranks below all others.
    groups = binned.groupBy("node", "group").agg(
        expr("count(*) AS length"),
        *(expr(f"bit_or(shiftleft((bin >> {i}) & 1, bit)) AS bits_{i}") for i in bins),
        *(expr(f"min(rank - (((bin >> {i}) & 1) << 48)) AS least_{i}") for i in bins),
    )
    bitmap_sql = (
        f"bit_or(if(group = {n // BINS_PER_GROUP}, bits_{n % BINS_PER_GROUP}, 0L))"
        for n in range(BITMAP_LONGS)
    )
    components_sql = " | ".join(
        f"(if(least_{i} < {-(2**47)}L, least_{i} & 15, 0L) << {4 * i})" for i in bins
    )
    groups_per_long = COMPONENTS_PER_LONG // BINS_PER_GROUP
    sketch_sql = (
        f"bit_or(if(group DIV {groups_per_long} = {n}, shiftleft({components_sql}, group % {groups_per_long} * {4 * len(bins)}), 0L))"
        for n in range(BITMAP_LONGS // COMPONENTS_PER_LONG)
    )
    prefilters = groups.groupBy("node").agg(
        expr("sum(length) AS length"),
        expr(f"array({', '.join(bitmap_sql)}) AS bitmap"),
        expr(f"array({', '.join(sketch_sql)}) AS sketch"),
    )
    return lines.join(prefilters, "node", "left")


def _build_comparison(similarity: LineSimilarity) -> Comparison:
    verify = partial(_verify_pairs, similarity=similarity)
    return Comparison(
        similarity.threshold,
        BITMAP_LONGS,
        verify,
        f"array_distinct({_shingles_sql('text', similarity)})",
    )


def _shingle_starts_sql(similarity: LineSimilarity) -> str:
    """Build SQL for the shingle start positions in `characters`, a UTF-32 encoded line."""
    return f"sequence(1, greatest(length(characters) - {4 * similarity.shingle - 1}, 1), 4)"


def _shingle_hash_sql(similarity: LineSimilarity) -> str:
    return f"xxhash64(substring(characters, start, {4 * similarity.shingle}))"


def _shingles_sql(text_col: str, similarity: LineSimilarity) -> str:
    hashes_sql = f"transform({_shingle_starts_sql(similarity)}, start -> {_shingle_hash_sql(similarity)})"
    return sql_let("characters", f"encode({text_col}, 'UTF-32')", hashes_sql)


def _verify_pairs(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the pairs whose Jaccard similarity meets the threshold. Generators ensure each value is computed once."""
    left_sql, right_sql = (
        _shingles_sql(text_col, similarity) for text_col in ("text", "other_text")
    )
    shingled = pairs.selectExpr(
        "node", "other", f"stack(1, {left_sql}, {right_sql}) AS (a, b)"
    )
    # A generator with a lambda is interpreted. A separate one lets the set operations use codegen for primitive longs.
    overlaps = shingled.selectExpr(
        "*", "stack(1, size(array_intersect(a, b))) AS common"
    )
    # The first size counts duplicates and is an upper bound, so the exact union is built only for pairs that fail with it.
    union_sizes = ("(size(a) + size(b) - common)", "size(array_union(a, b))")
    return overlaps.where(
        " OR ".join(
            f"common / {size} >= {similarity.threshold}D" for size in union_sizes
        )
    )


def _filter_lines(docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    keyed = docs.select(row_struct(docs), *map(expr, DOCUMENT_KEY))
    # The generator ensures the text is split only once, even if a downstream filter is pushed down to here.
    with_lines = lookup(
        keyed, first_occurrences, ["doc_order", "variant"], "left"
    ).selectExpr(
        "row",
        "coalesce(firsts, array()) AS firsts",
        "stack(1, split(row.text, '\\n')) AS lines",
    )
    # Blank lines sort before '!', the first visible character, so one comparison short-circuits nearly all lines.
    blank_positions_sql = f"array_compact(transform(lines, (line, n) -> if(line < '!' AND {_trim_sql('line')} = '', n, NULL)))"
    with_positions = with_lines.selectExpr(
        "row", "lines", f"sort_array(concat(firsts, {blank_positions_sql})) AS kept"
    )
    return with_positions.selectExpr(
        "row",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
        "array_join(transform(kept, n -> lines[n]), '\\n') AS text",
    )
