"""Test analytics edge cases that the test datasets do not cover."""

import math
import random

import pytest
from pyspark.sql.functions import desc

from ratehouse.analytics import anomalies, conversion, risk
from ratehouse.operators import series
from ratehouse.operators.keys import with_row_number, with_group_row_number
from ratehouse.schemas import DIM_CURRENCY, FACTS
from ratehouse.star import StarSchema
from tests import brute_force
from tests.building import day, make_df, make_star, collect_sorted


@pytest.mark.parametrize("decay", [0.94, 0.5])
def test_ewma_volatility_matches_recurrence_on_long_series(spark, decay):
    rng = random.Random(3)
    rates = {
        day_number: math.exp(rng.gauss(0, 0.01))
        for day_number in range(1, 15_000)
        if rng.random() < 0.98
    }
    squared_returns = [
        math.log(rate / rates[day_number - 1]) ** 2
        for day_number, rate in rates.items()
        if day_number - 1 in rates
    ]
    variances = squared_returns[:1]
    for squared_return in squared_returns[1:]:
        variances.append(decay * variances[-1] + (1 - decay) * squared_return)
    star = make_star(
        spark, [(day_number, "USD", "EUR", rate) for day_number, rate in rates.items()]
    )
    actual = [
        volatility
        for _, volatility in collect_sorted(
            risk.ewma_volatility(star, decay), "date", "volatility"
        )
    ]
    assert actual == pytest.approx(
        [math.sqrt(variance) for variance in variances], rel=1e-10
    )


def test_log_returns_are_finite_for_extreme_rates(spark):
    star = make_star(
        spark,
        [
            (1, "USD", "EUR", 1e-300),
            (2, "USD", "EUR", 1e300),
            (3, "USD", "EUR", 1e-300),
        ],
    )
    actual = [
        value
        for _, value in collect_sorted(
            series.compute_log_returns(series.get_points(star)), "date", "log_return"
        )
    ]
    assert actual == pytest.approx([600 * math.log(10), -600 * math.log(10)])


def test_redenomination_requires_persistent_power_of_ten_shift(spark):
    rates = {
        "CUT": [5000, 5100, 5050, 5.06, 5.1, 5.0, 5.0, 5000, 5.0],
        "SLIP": [5, 5, 5, 500, 5, 5, 5],
        "LONG SLIP": [5, 5, 5, 500, 500, 500, 5, 5, 5],
        "JUST BACK": [5, 5, 5, 500, 500, 500, 5],
        "FALL": [30, 30, 30, 1, 1, 1, 1],
        "LATE": [1, 1, 1, 1, 1, 100, 100],
    }
    star = make_star(
        spark,
        [
            (n, "USD", code, rate)
            for code in rates
            for n, rate in enumerate(rates[code], 1)
        ],
    )
    assert collect_sorted(
        anomalies.redenominations(star), "date", "zeros", "previous_rate"
    ) == [(day(4), 3, 5050)]


def test_display_amounts_uses_decimal_rounding(spark):
    rng = random.Random(5)
    edge_cases = [
        0.001005,
        0.0000025,
        0.9999995,
        999.9995,
        5e-12,
        4.999999999999999e-12,
        5e-324,
        999999999999999.9,
        1e15,
        0.0,
        None,
    ]
    rates = edge_cases + [
        float(f"{10 ** rng.uniform(-13, 15):.{rng.randint(1, 17)}g}")
        for _ in range(2000)
    ]
    format_options = [
        {},
        {
            "symbol": "$1\\",
            "symbol_first": True,
            "decimal_mark": ",",
            "thousands_separator": ".",
        },
        {
            "symbol": "ق.ز",
            "symbol_first": False,
            "decimal_mark": "",
            "thousands_separator": "\xa0,",
        },
    ]
    styles = [
        {"precision": precision, **options}
        for precision in (None, -1, 0, 2, 3, 8, 9)
        for options in format_options
    ]
    cases = list(enumerate((n, rate) for n in range(len(styles)) for rate in rates))
    rows_by_table = {
        DIM_CURRENCY.name: [
            {"currency_id": n, **style} for n, style in enumerate(styles)
        ],
        FACTS.name: [(fact_id, 1, n, rate) for fact_id, (n, rate) in cases],
    }
    actual_df = conversion.display_amounts(
        StarSchema(lambda table: make_df(spark, table, rows_by_table[table.name]))
    )
    expected = [
        (fact_id, brute_force.display_text(rate, **styles[n]))
        for fact_id, (n, rate) in cases
    ]
    assert collect_sorted(actual_df, "fact_id", "display_text") == expected


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_and_independent_of_partition_count(
    spark, settings, partitions
):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(1000).selectExpr("id", "if(id < 900, 'hot', string(id)) AS kind")
    assert collect_sorted(
        with_row_number(df, [desc("id")], "n", after=2**40), "id", "n"
    ) == [(n, 2**40 + 1000 - n) for n in range(1000)]
    assert collect_sorted(
        with_group_row_number(df, ["kind"], ["id"], "n"), "id", "n"
    ) == [(n, n + 1 if n < 900 else 1) for n in range(1000)]
