"""Query tests on small synthetic datasets, with expected results calculated by hand from the intended behaviour."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratehouse import schemas
from ratehouse.analytics import (
    anomalies,
    conversion,
    cross_rates,
    monitoring,
    risk,
    trends,
)
from ratehouse.queries import conversions, loads
from tests.building import (
    CLOCK,
    make_arrow_table,
    day,
    make_quote,
    make_responses_df,
    make_snapshot,
    make_star,
    collect_sorted,
)


@pytest.fixture
def data_set(tmp_path):
    """Return a function that writes a Parquet dataset with the given rows for each named table."""

    def write_dataset(**rows_by_table: list) -> str:
        for table in vars(schemas).values():
            if isinstance(table, schemas.Table):
                pq.write_table(
                    make_arrow_table(table, rows_by_table.get(table.name, [])),
                    tmp_path / f"{table.name}.parquet",
                )
        return str(tmp_path)

    return write_dataset


def add_response_ids(*rows: dict) -> list[dict]:
    return [{"response_id": n, **row} for n, row in enumerate(rows, 1)]


def build_usd_rates(spark, **rates: list):
    """Build a star schema of daily USD-based rates per currency, starting at day 1. None omits that day's fact."""
    quotes = (
        (n, "USD", code, rate)
        for code in rates
        for n, rate in enumerate(rates[code], 1)
    )
    return make_star(spark, [quote for quote in quotes if quote[3] is not None])


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


def test_daily_snapshots_return_first_success_or_last_error(spark, data_set):
    responses = [
        (1, "cut", "timeout"),
        (1, "first", None),
        (1, "second", None),
        (2, None, "a"),
        (2, None, "b"),
    ]
    rows = [
        {**make_snapshot(n, {}), "body": body, "error": error}
        for n, body, error in responses
    ]
    dataset_dir = data_set(
        snapshot_responses=add_response_ids(*rows, make_snapshot(9, {}, base="EUR"))
    )
    assert collect_sorted(
        loads.scan_daily_snapshots(spark, dataset_dir, day(1), day(2))
    ) == [
        ("EUR", day(1), None, "missing"),
        ("EUR", day(2), None, "missing"),
        ("USD", day(1), "first", None),
        ("USD", day(2), None, "b"),
    ]


def test_cross_rate_selects_same_document_as_load(spark, data_set):
    documents = add_response_ids(
        make_snapshot(1, {"EUR": 9, "GBP": 9, "JPY": "x"}),
        make_snapshot(1, {"GBP": "0.5", "EUR": 0.75, "ZZZ": "x"}),
        make_snapshot(1, {"EUR": 8, "GBP": 8}),
        make_snapshot(2, {"EUR": 1}),
        make_snapshot(2, {"EUR": 7, "GBP": 7}),
        make_snapshot(3, {"EUR": 1, "GBP": 0}),
    )
    currencies = [
        {"currency_id": n, "short_code": code}
        for n, code in enumerate(["EUR", "GBP", "JPY"])
    ]
    dataset_dir = data_set(snapshot_responses=documents, dim_currency=currencies)
    result_df = conversions.cross_rate_from_snapshots(spark, dataset_dir)
    assert collect_sorted(result_df) == [
        ("USD", day(1), 0.75, 0.5, 1.5),
        ("USD", day(3), 1.0, 0.0, None),
    ]


def test_rebased_rates_and_cross_rate_matrix(spark):
    star = build_usd_rates(spark, EUR=[0.5, 0.0], JPY=[100.0, 100.0])
    assert collect_sorted(cross_rates.rebase(star)) == [
        ("USD", day(1), "EUR", 1.0),
        ("USD", day(1), "JPY", 200.0),
    ]
    assert collect_sorted(cross_rates.matrix(star)) == [
        ("USD", day(1), "EUR", "JPY", 0.005),
        ("USD", day(1), "JPY", "EUR", 200.0),
    ]


def test_progress_gaps_coverage_rollup_and_audit(spark):
    quotes = [
        (1, "USD", "EUR", 1.0),
        (1, "USD", "EUR", 2.0),
        (1, None, "USD", 0.0),
        (4, "USD", "EUR", 1.0),
    ]
    star = make_star(spark, [*quotes, (32, "XXX", "EUR", 1.0)])
    assert collect_sorted(monitoring.get_load_progress(star, CLOCK)) == [
        (None, day(1), day(1), 1, 1, 3, 4),
        ("USD", day(1), day(4), 2, 3, 4, 1),
        ("XXX", day(32), day(32), 1, 1, 5, 0),
    ]
    assert collect_sorted(monitoring.find_missing_date_ranges(star)) == [
        ("USD", day(2), day(3), 2)
    ]
    assert collect_sorted(monitoring.currency_coverage(star)) == [
        (1, "EUR", 4, 3, 2, day(1), day(32), "current"),
        (2, "USD", 1, 1, 0, day(1), day(1), "lapsed"),
    ]
    rollup_df = monitoring.calendar_rollup(star)
    assert collect_sorted(rollup_df, *rollup_df.columns[1:]) == [
        (None, None, 5, 3, 2, 2, 1),
        (1996, None, 5, 3, 2, 2, 1),
        (1996, 1, 4, 2, 2, 1, 1),
        (1996, 2, 1, 1, 1, 1, 0),
    ]
    # Neither XXX nor the null base currency is in the currency dimension.
    assert collect_sorted(monitoring.audit(star), "rule", "findings") == [
        ("catalogued", 2),
        ("one_per_day", 1),
        ("usable", 1),
    ]


def test_reliability_counts_each_attempt_once(spark):
    attempts = [
        (1, 1, "timeout"),
        (1, 1, "timeout"),
        (2, 1, None),
        (3, 2, "http 500"),
        (4, 3, None),
    ]
    responses_df = make_responses_df(
        spark,
        *(
            {**make_snapshot(n, {}), "response_id": response_id, "error": error}
            for response_id, n, error in attempts
        ),
    )
    assert collect_sorted(monitoring.fetch_reliability(responses_df)) == [
        ("USD", 4, 2, 3, 1, 1, "http 500")
    ]


def test_series_summaries_handle_missing_day_and_invalid_rate(spark):
    star = build_usd_rates(spark, EUR=[2.0, 6.0, None, 1.0, -1.0])
    assert collect_sorted(trends.latest_rate_per_currency(star)) == [
        ("USD", 1, "EUR", day(4), 1.0, 1)
    ]
    assert collect_sorted(trends.monthly_summary(star)) == [
        ("USD", 1, day(1), 3, 2.0, 1.0, 1.0, 6.0, 3.0)
    ]
    assert_close(
        collect_sorted(
            trends.rolling_statistics(star, days=3),
            "date",
            "points",
            "mean_rate",
            "stddev_rate",
        ),
        [
            (day(1), 1, 2.0, None),
            (day(2), 2, 4.0, math.sqrt(8)),
            (day(4), 2, 3.5, math.sqrt(12.5)),
        ],
    )
    assert collect_sorted(
        trends.forward_fill_rates(star), "date", "rate", "is_filled"
    ) == [
        (day(1), 2.0, False),
        (day(2), 6.0, False),
        (day(3), 6.0, True),
        (day(4), 1.0, False),
    ]
    assert_close(
        collect_sorted(risk.max_drawdown(star)),
        [("USD", 1, 5 / 6, day(2), 6.0, day(4), 1.0)],
    )


def test_top_movers_and_strength_index(spark):
    star = build_usd_rates(
        spark, EUR=[1.0, 8.0, 8.0], GBP=[1.0, 0.5, None, 9.0], USD=[1.0, 1.0]
    )
    assert collect_sorted(
        trends.top_movers(star, top=2),
        "date",
        "place",
        "currency_id",
        "relative_change",
    ) == [(day(2), 1, 1, 7.0), (day(2), 2, 2, -0.5), (day(3), 1, 1, 0.0)]
    assert_close(
        collect_sorted(trends.strength_index(star)),
        [("USD", day(2), 2, 200.0), ("USD", day(3), 1, 200.0)],
    )


def test_volatility_ranks_and_correlation(spark):
    star = build_usd_rates(
        spark, EUR=[1.0, 2.0, 1.0], GBP=[4.0, 1.0, 4.0], PEG=[3.0, 3.0, 3.0]
    )
    eur_volatility = math.log(2) * math.sqrt(2 * 365)
    ranks = collect_sorted(
        risk.yearly_volatility(star, min_returns=2),
        "currency_id",
        "volatility",
        "place",
    )
    assert_close(
        ranks, [(1, eur_volatility, 2), (2, 2 * eur_volatility, 1), (3, 0.0, 3)]
    )
    correlations = collect_sorted(risk.correlation_with(star, min_returns=2))
    assert_close(correlations, [("USD", 2, 2, -1.0, -2.0), ("USD", 3, 2, None, 0.0)])


def test_value_at_risk_compares_each_loss_with_prior_tail_losses(spark):
    star = build_usd_rates(spark, EUR=[1.0, 4.0, 8.0, 4.0, 8.0, 32.0])
    backtest_df = risk.value_at_risk(star, history=3, min_history=3, tail_percent=50)
    assert collect_sorted(backtest_df.drop("base_currency", "currency_id")) == [
        (day(5), 0.5, 3, 0.5, 0.625, False),
        (day(6), 0.75, 3, 0.5, 0.5, True),
    ]
    assert collect_sorted(risk.compute_breach_shares(backtest_df)) == [("USD", 2, 0.5)]


def test_stale_runs_and_spikes(spark):
    star = build_usd_rates(
        spark, EUR=[2.0, 2.0, None, 2.0, 2.0, 2.0, 20.0, 2.0, 4.0], USD=[1.0] * 9
    )
    assert collect_sorted(anomalies.find_stale_runs(star)) == [
        ("USD", 1, day(1), day(6), 5, 2.0)
    ]
    assert collect_sorted(
        anomalies.detect_spikes(star), "date", "rate", "median_rate"
    ) == [(day(7), 20.0, 2.0)]


def test_inverse_and_triangular_checks(spark):
    quotes = [
        ("USD", "EUR", 0.5),
        ("EUR", "USD", 2.0),
        ("USD", "JPY", 100.0),
        ("JPY", "USD", 0.02),
    ]
    star = make_star(
        spark,
        [
            (1, *quote)
            for quote in [*quotes, ("EUR", "JPY", 210.0), ("JPY", "EUR", 0.005)]
        ],
    )
    assert_close(
        collect_sorted(
            anomalies.check_inverse_rates(star),
            "code_a",
            "code_b",
            "round_trip",
            "is_consistent",
        ),
        [
            ("EUR", "JPY", 1.05, False),
            ("EUR", "USD", 1.0, True),
            ("JPY", "USD", 2.0, False),
        ],
    )
    assert collect_sorted(anomalies.find_triangular_mismatches(star)) == [
        (day(1), "EUR", "JPY", 210.0, 200.0)
    ]


def test_orders_use_latest_rate_as_of_order_date(spark):
    order_dates = [
        datetime(1995, 12, 31, 23),
        datetime(1996, 1, 2, 23),
        datetime(2030, 1, 1),
        None,
    ]
    orders = pa.table(
        {
            "o_orderkey": [1, 2, 3, 4],
            "o_orderdate": order_dates,
            "o_totalprice": [10.0] * 4,
        }
    )
    converted_df = conversion.convert_orders(
        spark.createDataFrame(orders),
        build_usd_rates(spark, EUR=[2.0, None, 3.0]),
        ["EUR"],
    )
    assert collect_sorted(converted_df, "o_orderkey", "rate_date", "amount") == [
        (1, None, None),
        (2, day(1), 20.0),
        (3, day(3), 30.0),
        (4, None, None),
    ]


def test_translates_revenue_at_current_and_prior_year_mean_rates(spark):
    star = make_star(
        spark,
        [(1, "USD", "EUR", 1.0), (2, "USD", "EUR", 3.0), (367, "USD", "EUR", 4.0)],
    )
    line_items = pa.table(
        {
            "l_shipdate": [day(386)] * 2,
            "l_extendedprice": [100.0, 9.0],
            "l_discount": [0.5, None],
        }
    )
    assert collect_sorted(
        conversion.translate_revenue(spark.createDataFrame(line_items), star)
    ) == [(day(367), 1, 50, 4, 200, 100)]


def test_revalues_line_items_at_each_month_end_before_shipment(spark):
    star = make_star(
        spark,
        [(10, "USD", "EUR", 2.0), (31, "USD", "EUR", 3.0), (40, "USD", "EUR", 1.0)],
    )
    orders_df = spark.createDataFrame(
        pa.table({"o_orderkey": [1, 2], "o_orderdate": [day(15), day(5)]})
    )
    shipments = {
        "l_orderkey": [1, 1, 2],
        "l_shipdate": [date(1996, 2, 29), date(1996, 3, 1), date(1996, 2, 1)],
    }
    line_items_df = spark.createDataFrame(pa.table(shipments)).selectExpr(
        "*", "20D AS l_extendedprice", "0.5D AS l_discount"
    )
    assert collect_sorted(
        conversion.revalue_open_lines(orders_df, line_items_df, star, ["EUR"])
    ) == [
        ("EUR", date(1996, 1, 31), 3, 1, 40, 60, 20),
        ("EUR", date(1996, 2, 29), 1, 0, 20, 10, -10),
    ]
