"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from ratehouse.schemas import quote_identifier

# Size of the filter in `split_by_bloom_filter`, in 64-bit words. It is fixed regardless of the number of keys.
SCREEN_WORDS = 2**19


def broadcast_calendar(days: DataFrame) -> DataFrame:
    """Broadcast a DataFrame that has at most one narrow row per calendar day.

    Its size is bounded at 36,525 rows per century, regardless of the number of bases and currencies. All other
    joins, except those in `split_by_bloom_filter`, rely on Spark's automatic broadcast threshold.
    """
    return broadcast(days)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows` to `table`, allowing adaptive query execution to split skewed keys across tasks.

    Spark skips skew join optimisation when an aggregation just before or after the join shares its partitioning.
    Exploding a key from a one-element array hides the partitioning at the cost of one projection.
    """

    def hide_partitioning(df: DataFrame) -> DataFrame:
        return df.withColumn(
            keys[0], expr(f"explode(array({quote_identifier(keys[0])}))")
        )

    return hide_partitioning(rows.join(hide_partitioning(table), list(keys), how))


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `others`, using a null-safe semi join."""
    return _filter_by_keys(rows, others, keys, "left_semi")


def not_matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `others`, using a null-safe anti join."""
    return _filter_by_keys(rows, others, keys, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible key matches in `others` and definite non-matches.

    Broadcasts a fixed-size Bloom filter. More keys mean more false positives for an exact join to resolve.
    """
    column_types = dict(rows.dtypes)
    hash_sql = f"xxhash64({', '.join(f'try_cast({quote_identifier(key)} AS {column_types[key]})' for key in keys)})"
    word_index_sql = f"{hash_sql} & {SCREEN_WORDS - 1}"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (32, 40, 48)
    )
    bloom_filter = broadcast(
        others.groupBy(expr(f"{word_index_sql} AS _word")).agg(
            expr(f"bit_or({bitmask_sql}) AS _bits")
        )
    )
    might_contain = expr(
        f"({word_index_sql}) = _word AND (({bitmask_sql}) & ~_bits) = 0"
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def prune_history(history: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter `history` to the rows `batch` could match: those at or above the batch's minimum `column` value.

    Spark pushes the predicate down to the scan, so older files are skipped if the column increases over time.
    """
    return history.where(col(column) >= batch.agg(F.min(column)).scalar())


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter `rows` with a null-safe join. A one-element array hides the keys' partitioning, as in `lookup`."""
    aliased_keys = ", ".join(
        f"{quote_identifier(key)} AS _key_{i}" for i, key in enumerate(keys)
    )
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> _key_{i}" for i, key in enumerate(keys)
    )
    return rows.join(
        others.selectExpr(f"inline(array(struct({aliased_keys})))"),
        expr(join_condition),
        how,
    )
