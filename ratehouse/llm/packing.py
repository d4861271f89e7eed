"""Pack document pieces into training sequences with little padding.

Only the histogram of piece lengths is collected to the driver. `cutting_stock` turns it into packing patterns, each
pattern slot maps to a range of ranks, and each piece is assigned to a sequence by its rank among pieces of its size.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
)

from ratehouse.llm.cutting_stock import Pattern, solve_cutting_stock
from ratehouse.llm.frames import materialize, row_struct
from ratehouse.llm.tokenizing import ID_TYPE
from ratehouse.operators.keys import with_row_number

SLOT_COLUMNS = ("size", "first_rank", "end_rank", "first_sequence", "slot")


def pack(
    pieces: DataFrame, max_length: int = 2048, size_classes: int = 256
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a 0-based `sequence_id` and an `offset` within it, with no gaps.

    Existing columns with these two names are overwritten; all others pass through. Lengths are rounded up to at most
    `size_classes` sizes, which bounds the linear program but wastes half a size class per piece on average. Pieces of
    equal size are ranked by a hash of `doc_id` and `start`, so results are deterministic and adjacent pieces unrelated.

    Every row is packed, including duplicates and rows with a null `doc_id`. Raises `ValueError` if a length is null or
    not between 1 and `max_length`; `tokenize_into_pieces` never produces such lengths.
    """
    class_width = -(-max_length // size_classes)
    capacity = max_length // class_width
    size_expr = f"if(length BETWEEN 1 AND {max_length}, least(ceil(length / {class_width}), {capacity}), 0) AS size"
    keyed = pieces.select(
        row_struct(pieces),
        expr(size_expr),
        monotonically_increasing_id().alias("piece"),
    )
    # Token ids are larger than their source text and compress poorly with Spark's default codec.
    materialized = materialize(keyed, compression="zstd")
    plan = solve_cutting_stock(
        dict(materialized.groupBy("size").count().collect()), capacity
    )

    sort_keys = materialized.selectExpr(
        "piece", "size", "row.length", "xxhash64(row.doc_id, row.start) AS turn"
    )
    ranked = with_row_number(
        sort_keys, ["size", "turn", "length", "piece"], "rank", after=-1
    )
    # Small enough to broadcast: the plan has a few patterns per size, each with at most `size_classes` slots.
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(plan)))
    assigned = ranked.join(slots, "size").where(
        "first_rank <= rank AND rank < end_rank"
    )
    placements = assigned.withColumn(
        "sequence_id", expr("first_sequence + rank - first_rank")
    ).selectExpr(
        "piece",
        "sequence_id",
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY slot) - length AS offset",
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized.join(placements, "piece").select(row.alias("row")).select("row.*")
    )


def build_padded_sequences(
    packed: DataFrame, pad_id: int, max_length: int = 2048
) -> DataFrame:
    """Concatenate the `ids` of packed pieces into sequences, returning `sequence_id`, `n_tokens` and `ids`.

    Each sequence is padded to `max_length`, unless its token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded_size = expr(
        f"int({ID_TYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {max_length}))"
    )
    return sequences.withColumn(
        "ids",
        rpad("ids", padded_size, lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))),
    )


def _build_slot_table(plan: dict[Pattern, int]) -> pa.Table:
    """Map each pattern slot to the rank range that fills it across consecutive sequences. Ranks increase with size."""
    slots_by_size = defaultdict(list)
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items()):
        for slot, size in enumerate(pattern):
            slots_by_size[size].append((num_sequences, first_sequence, slot))
        first_sequence += num_sequences
    rows, rank = [], 0
    for size, slots in sorted(slots_by_size.items()):
        for num_sequences, first_sequence, slot in slots:
            rows.append(
                dict(
                    zip(
                        SLOT_COLUMNS,
                        (size, rank, rank + num_sequences, first_sequence, slot),
                    )
                )
            )
            rank += num_sequences
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(SLOT_COLUMNS, pa.int64()))
    )
