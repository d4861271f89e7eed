"""Build test datasets with edge cases that the table schemas allow. All injected values are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_RATES = [
    None,
    0.0,
    -0.0,
    -1.5,
    math.nan,
    math.inf,
    -math.inf,
    1e-9,
    1e10,
    2e15,
]
EDGE_CASE_BASES = [None, "", "usd", " USD", "ＵＳＤ", "O'Neil", "\U0001f4b1"]

# Deliberately malformed or unusual response bodies.
EDGE_CASE_SNAPSHOTS = [
    None,
    '{"base":"USD","rates":{"EUR":1}} trailing',
    "{'base':'USD','rates':{'EUR':1}}",
    '[{"base":"USD","rates":{"EUR":1}}]',
    '{"base":"USD","rates":"{\\"EUR\\":1}"}',
    '{"base":7,"timestamp":"99","rates":{"EUR":"1e2","GBP":0,"EUR":2.5}}',
    '{"base":["USD"],"timestamp":12.5,"date":null,"rates":{"GBP":"x","GBP":null,"E\\u0055R":-3}}',
    '{"base":"NEW","timestamp":-5,"rates":{"nobody":true,"":1}}',
    '{"base":"NEW","date":"2001-02-30","rates":{"EUR":1}}',
    '{"base":"NEW","date":"2001-2-3","rates":{"EUR":1}}',
    '{"base":"NEW","date":20011230,"rates":{"EUR":1}}',
    '{"base":"NEW","date":"2001-12-30","rates":{"EUR":"+1","GBP":" 2","JPY":"NaN"}}',
    '\n {"base":"NEW","date":"2001-12-30","rates":{"EUR":4,"GBP":2}} \n',
]

EDGE_CASE_PAGES = [
    None,
    "",
    "[]",
    '{"response":{"id":1}}',
    '{"response":[1,null,"text",[{"id":2}]]}',
    '{"response":[]} x',
]

# Table name -> (per-column injection probability, edge-case values by column, fraction of rows to duplicate).
EDGE_CASES_BY_TABLE = {
    "fact_exchange_rate": (
        0.01,
        {
            "rate": EDGE_CASE_RATES,
            "base_currency": EDGE_CASE_BASES,
            "date_id": [2**40],
            "currency_id": [2**41],
            "timestamp": [None],
        },
        0,
    ),
    "dim_currency": (
        0.2,
        {
            "name": [None],
            "symbol": [None, "$1\\"],
            "precision": [None, -1, 9],
            "symbol_first": [None],
        },
        0,
    ),
    "dim_date": (0, {}, 0),
    "snapshot_responses": (0.2, {"body": EDGE_CASE_SNAPSHOTS}, 0.1),
    "catalog_responses": (0.2, {"body": EDGE_CASE_PAGES}, 0),
    "staged_quotes": (
        0.03,
        {
            "rate": EDGE_CASE_RATES,
            "base_currency": EDGE_CASE_BASES,
            "date": [date(1970, 1, 1)],
            "currency_code": ["EUR"],
        },
        0.1,
    ),
    "staged_facts": (
        0.02,
        {
            "rate": EDGE_CASE_RATES,
            "fact_id": [None, 1],
            "date_id": [None, -1],
            "currency_id": [None, -1],
        },
        0.01,
    ),
    "staged_currencies": (
        0.3,
        {
            "id": [None, 2],
            "precision": ["2147483648", "-0", "٣", "1\n"],
            "symbol_first": [" Y ", "on"],
        },
        0,
    ),
    "staged_dates": (0.1, {"date": [None], "date_id": [None]}, 0.2),
    "orders": (
        0.05,
        {
            "o_orderdate": [None, datetime(1900, 1, 1), datetime(2030, 1, 1, 23, 59)],
            "o_totalprice": EDGE_CASE_RATES,
        },
        0,
    ),
    "lineitem": (
        0.02,
        {
            "l_shipdate": [None],
            "l_discount": [None, math.nan],
            "l_extendedprice": [None, math.inf],
        },
        0.05,
    ),
}


def write_edge_case_dataset(source: Path, target: Path, seed: int = 1) -> None:
    """Copy a dataset, injecting edge-case values, adding duplicate rows and randomizing the row order."""
    target.mkdir()
    rng = random.Random(seed)
    for name, (
        probability,
        edge_cases,
        duplicate_fraction,
    ) in EDGE_CASES_BY_TABLE.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = [
            _inject_edge_cases(row, probability, edge_cases, rng)
            for row in table.to_pylist()
        ]
        rows += rng.choices(rows, k=int(len(rows) * duplicate_fraction))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_empty_dataset(source: Path, target: Path) -> None:
    target.mkdir()
    for name in EDGE_CASES_BY_TABLE:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )


def _inject_edge_cases(
    row: dict, probability: float, edge_cases: dict[str, Sequence], rng: random.Random
) -> dict:
    return row | {
        column: rng.choice(values)
        for column, values in edge_cases.items()
        if rng.random() < probability
    }
