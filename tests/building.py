"""Builders for small test inputs. All rates, documents and keys in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratehouse.clock import Clock
from ratehouse.schemas import (
    CATALOG_RESPONSES,
    DIM_CURRENCY,
    DIM_DATE,
    FACTS,
    SNAPSHOT_RESPONSES,
    STAGED_QUOTES,
    Table,
)
from ratehouse.sources.warehouse import Warehouse
from ratehouse.star import StarSchema

STANDARD_CODES = ["USD", "EUR", "GBP", "JPY", "CHF"]

# Fixed at the start of day 6.
CLOCK = Clock.at("1996-01-06")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Convert a day number to a date. Day 1 is the start of the rate history, 1996-01-01."""
    return date(1995, 12, 31) + timedelta(days=number)


def make_arrow_table(table: Table, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from positional or named rows. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_snapshot(
    number: int, rates: object, base: str = "USD", **overrides: object
) -> dict:
    """Build a snapshot response for one base currency and day, applying `overrides` to its JSON body."""
    payload = {
        "base": base,
        "date": day(number).isoformat(),
        "rates": rates,
        **overrides,
    }
    return {
        "requested_base": base,
        "requested_date": day(number),
        "body": json.dumps(payload),
    }


def make_responses_df(
    spark: SparkSession, *rows: Mapping, first_id: int = 1
) -> DataFrame:
    """Build a DataFrame of snapshot responses, with sequential IDs unless a row sets `response_id`."""
    return make_df(
        spark,
        SNAPSHOT_RESPONSES,
        [{"response_id": n, **row} for n, row in enumerate(rows, first_id)],
    )


def make_page(*records: object, fetched: int = 1) -> dict:
    return {"fetch_date": day(fetched), "body": json.dumps({"response": records})}


def make_pages_df(spark: SparkSession, *rows: Mapping, first_id: int = 1) -> DataFrame:
    return make_df(
        spark,
        CATALOG_RESPONSES,
        [{"response_id": n, **row} for n, row in enumerate(rows, first_id)],
    )


def make_standard_page() -> dict:
    return make_page(
        *({"id": n, "short_code": code} for n, code in enumerate(STANDARD_CODES, 1))
    )


def make_quote(
    batch_id: int,
    pos: int,
    code: str,
    rate: float | None,
    number: int = 1,
    **overrides: object
) -> dict:
    """Build a staged quote with USD as the default base currency, applying `overrides` to its columns."""
    values = (batch_id, pos, code, rate, "USD", day(number), 100)
    return {**dict(zip(STAGED_QUOTES.columns, values, strict=False)), **overrides}


def add_currencies(warehouse: Warehouse, codes: Sequence[str]) -> None:
    rows = [{"currency_id": n, "short_code": code} for n, code in enumerate(codes, 1)]
    with warehouse.change() as transaction:
        transaction.append(DIM_CURRENCY, make_df(warehouse.spark, DIM_CURRENCY, rows))


def make_star(
    spark: SparkSession, quotes: Sequence[tuple[int, str | None, str, float | None]]
) -> StarSchema:
    """Build a star schema with one fact per (day number, base, code, rate), assigning fact IDs in input order."""
    ids = {
        code: n for n, code in enumerate(sorted({code for _, _, code, _ in quotes}), 1)
    }
    rows_by_table = {
        DIM_CURRENCY.name: [
            {"currency_id": n, "short_code": code} for code, n in ids.items()
        ],
        DIM_DATE.name: [
            (n, day(n), *day(n).timetuple()[:3])
            for n in {day_num for day_num, *_ in quotes}
        ],
        FACTS.name: [
            (n, day_num, ids[code], rate, base)
            for n, (day_num, base, code, rate) in enumerate(quotes, 1)
        ],
    }
    return StarSchema(lambda table: make_df(spark, table, rows_by_table[table.name]))
