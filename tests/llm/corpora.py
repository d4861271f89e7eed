"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "nul\x00byte and no-break space em\x1cseparator\x85next",
    "日本語のテキスト、句読点。 😀😀 é ΟΔΟΣ İstanbul ß",
    "it's   we'll\n\n\n 'd  12345 3.14 !!! <|endoftext|>  <|endoftext|><|startoftext|>x  ",
    "a" * 3000,
    "ab " * 2000,
]

# Column names that the operators use internally.
CLASHING_NAMES = [
    *(
        "row",
        "node",
        "root",
        "bucket",
        "block",
        "size",
        "key",
        "draw",
        "copies",
        "n",
        "lines",
        "kept",
        "score",
    ),
    *(
        "doc_order",
        "variant",
        "quality",
        "rank",
        "piece",
        "length",
        "id",
        "copy",
        "repeat",
        "odd name.with`marks",
    ),
]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of (`doc_id`, `text`, ...) rows, adding columns that collide with internal column names."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_clashing_columns(spark.createDataFrame(list(rows), schema))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = {node: [] for node in nodes}
    for source, target in edges:
        adjacency[source].append(target)
        adjacency[target].append(source)
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots
