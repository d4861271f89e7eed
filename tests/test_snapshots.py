"""Tests for parsing the provider's daily snapshots. The invalid documents are synthetic."""

import json
import math
import random

import pytest

from ratehouse.operators import snapshots
from ratehouse.schemas import DIM_CURRENCY
from tests.building import (
    CLOCK,
    day,
    make_df,
    make_responses_df,
    make_snapshot,
    make_star,
    collect_sorted,
)

REJECTION_REASON_BY_BODY = {
    None: "fetch_failed",
    "": "malformed_json",
    "null": "malformed_json",
    '"text"': "malformed_json",
    "<html>busy</html>": "malformed_json",
    '{"rates":{"EUR":1}': "malformed_json",
    '{"rates":{"EUR":1}}}': "malformed_json",
    '{"rates":{"EUR":1}}]': "malformed_json",
    '{"rates":{"EUR":1}},{"rates":{"EUR":2}}': "malformed_json",
    '{"rates":{"EUR":1}},{"_end":"yes"}': "malformed_json",
    '{"rates":{"EUR":1}},{"_end":"yes"}]': "malformed_json",
    '{"rates":{"EUR":1,}}': "malformed_json",
    '{"rates":{"EUR":NaN}}': "malformed_json",
    '{"rates":{"EUR":01}}': "malformed_json",
    "{'rates':{'EUR':1}}": "malformed_json",
    '[{"rates":{"EUR":1}}]': "malformed_json",
    "{}": "no_rates",
    '{"rates":null}': "no_rates",
    '{"rates":{}}': "no_rates",
    '{"rates":[{"EUR":1}]}': "no_rates",
    '{"rates":"{\\"EUR\\":1}"}': "no_rates",
    '{"meta":{"rates":{"EUR":1}}}': "no_rates",
    '{"date":"x","rates":0}': "no_rates",
    '{"date":"1996-02-30","rates":{"EUR":1}}': "bad_date",
    '{"date":"1996-2-3","rates":{"EUR":1}}': "bad_date",
    '{"date":"1996-02-03\\n","rates":{"EUR":1}}': "bad_date",
    '{"date":"0000-01-01","rates":{"EUR":1}}': "bad_date",
    '{"date":" ","rates":{"EUR":"x"}}': "bad_date",
    '{"rates":{"EUR":""}}': "bad_rate",
    '{"rates":{"EUR":"1,25"}}': "bad_rate",
    '{"rates":{"EUR":"Infinity"}}': "bad_rate",
    r'{"rates":{"EUR":"\"Infinity\""}}': "bad_rate",
    r'{"rates":{"EUR": "\u0022-\u0049nfinity\""}}': "bad_rate",
    '{"rates":{"EUR":"1.5d"}}': "bad_rate",
    '{"rates":{"EUR":true}}': "bad_rate",
    '{"rates":{"EUR":{"mid":1}}}': "bad_rate",
    '{"rates":{"EUR":1,"EUR":"x"}}': "bad_rate",
    '{"rates":{"EUR":"x","EUR":1}}': None,
    '{"rates":{"EUR":null,"eur":"x"}}': None,
    '\n{"rates":{"EUR":"-1.5e-3"}}\n': None,
}


@pytest.fixture(scope="module")
def currencies(spark):
    return make_df(
        spark,
        DIM_CURRENCY,
        [{"currency_id": 1, "short_code": "EUR"}, {"currency_id": 2}],
    )


def test_assigns_first_matching_rejection_reason(spark, currencies):
    rows = [
        {**make_snapshot(n, {}), "body": body}
        for n, body in enumerate(REJECTION_REASON_BY_BODY, 1)
    ]
    documents_df = snapshots.parse_documents(make_responses_df(spark, *rows), CLOCK)
    reason_by_id = dict(
        snapshots.find_rejections(
            documents_df, currencies, make_star(spark, []).stored_days()
        ).collect()
    )
    assert {
        body: reason_by_id.get(n) for n, body in enumerate(REJECTION_REASON_BY_BODY, 1)
    } == REJECTION_REASON_BY_BODY


def test_malformed_json_detection_matches_strict_parser(spark):
    rng = random.Random(11)
    valid_body = '{"meta":{"a":[1,true,null,"\\u00e9\\n"]},"base":"USD","rates":{"EUR":-1.25e-3,"GBP":"2","JPY":0}}'

    def make_fuzzed_body() -> str:
        start = rng.randrange(len(valid_body) + 1)
        inserted = "".join(rng.choices("{}[]\",:\\.-+0e1 \n\tx/'", k=rng.randrange(3)))
        return valid_body[:start] + inserted + valid_body[start + rng.randrange(3) :]

    def is_json_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    responses_df = make_responses_df(
        spark,
        *({**make_snapshot(1, {}), "body": make_fuzzed_body()} for _ in range(5000)),
    )
    results = snapshots.extract_fields(responses_df).select("body", "fault").collect()
    assert [
        body
        for body, fault in results
        if is_json_object(body) == (fault == "malformed_json")
    ] == []


def test_accepts_one_document_per_new_base_and_date(spark, currencies):
    responses_df = make_responses_df(
        spark,
        make_snapshot(1, {"EUR": 1}),
        make_snapshot(3, {"EUR": 1}, date="1996-01-02"),
        make_snapshot(2, {"EUR": "x"}),
        make_snapshot(2, {"EUR": 1}),
        make_snapshot(2, {"EUR": 1}, base="GBP"),
        {**make_snapshot(1, {"EUR": 1}, base=None), "requested_base": "CHF"},
        {**make_snapshot(4, {"EUR": 1}), "error": "http 500"},
    )
    stored_days_df = make_star(
        spark, [(1, "USD", "EUR", 1.0), (1, None, "EUR", 1.0)]
    ).stored_days()
    rejections_df = snapshots.find_rejections(
        snapshots.parse_documents(responses_df, CLOCK), currencies, stored_days_df
    )
    assert collect_sorted(rejections_df) == [
        (1, "duplicate_date"),
        (2, "duplicate_date"),
        (3, "bad_rate"),
        (6, "duplicate_date"),
        (7, "fetch_failed"),
    ]


def test_duplicate_currency_code_keeps_first_position_and_last_value(spark):
    body = '{"rates":{"b":1,"\\u0041":2,"b":"3.5","c":"x","A":null," d":-1e400,"b":4,"e":-0.0}}'
    row = {**make_snapshot(1, {}), "response_id": 1, "body": body}
    quotes_df = snapshots.explode_quotes(
        snapshots.parse_documents(make_responses_df(spark, row, row), CLOCK)
    )
    assert collect_sorted(quotes_df, "pos", "currency_code", "rate") == [
        (0, "b", 4.0),
        (1, "A", None),
        (2, "c", None),
        (3, " d", -math.inf),
        (4, "e", 0.0),
    ]


def test_parses_large_document_without_truncation(spark):
    num_quotes = 100_000
    entries = ",".join(f'"C{n}":{n}' for n in range(num_quotes))
    row = {**make_snapshot(1, {}), "body": '{"rates":{' + entries + ',"C0":-1}}'}
    quotes = (
        snapshots.explode_quotes(
            snapshots.parse_documents(make_responses_df(spark, row), CLOCK)
        )
        .toArrow()
        .sort_by("pos")
    )
    assert quotes["rate"].to_pylist() == [-1, *range(1, num_quotes)]


def test_missing_and_mistyped_header_fields_fall_back_to_defaults(spark):
    responses_df = make_responses_df(
        spark,
        make_snapshot(1, {"EUR": 1}, date="1995-06-01", timestamp=2**40),
        make_snapshot(2, {"EUR": 1}, date="", timestamp=0),
        {
            **make_snapshot(3, {}),
            "body": '{"base":5,"timestamp":"7","rates":{"EUR":1},"meta":{"base":"USD"}}',
        },
        {
            **make_snapshot(4, {}),
            "body": '{"base":"5","date":null,"timestamp":7.0,"rates":{"EUR":1}}',
        },
    )
    now = CLOCK.epoch_seconds
    assert collect_sorted(
        snapshots.parse_documents(responses_df, CLOCK),
        "response_id",
        "base_currency",
        "date",
        "timestamp",
    ) == [
        (1, "USD", day(-213), 2**40),
        (2, "USD", day(2), now),
        (3, None, day(3), now),
        (4, "5", day(4), now),
    ]
