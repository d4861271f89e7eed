"""Compare value at risk on synthetic rates with a reference that fully sorts each lookback window."""

import math
import random
from itertools import pairwise

import pytest

from ratehouse.analytics import risk
from tests.building import day, make_star


@pytest.mark.parametrize(
    ("history", "min_history", "tail_percent"), [(250, 20, 1), (32, 40, 30)]
)
def test_value_at_risk_is_exact_without_sorting_windows(
    spark, settings, capsys, history, min_history, tail_percent
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng, quotes, expected = random.Random(2), [], {}
    for base, num_days in (("USD", 600), ("GBP", 15), ("JPY", 260)):
        rates = [float(rng.randint(1, 12)) for _ in range(num_days)]
        quotes += [
            (day_number, base, "EUR", rate) for day_number, rate in enumerate(rates)
        ]
        losses = [1 - previous / rate for previous, rate in pairwise(rates)]
        for n in range(min_history, len(losses)):
            window = losses[:n][-history:]
            tail_losses = sorted(window)[-math.ceil(len(window) * tail_percent / 100) :]
            shortfall = pytest.approx(
                sum(tail_losses) / len(tail_losses), rel=0, abs=1e-12
            )
            expected[base, 1, day(n + 1)] = (
                losses[n],
                len(window),
                tail_losses[0],
                shortfall,
                losses[n] > tail_losses[0],
            )
    backtest_df = risk.value_at_risk(
        make_star(spark, quotes), history, min_history, tail_percent
    )
    actual = backtest_df.collect()
    assert (
        len(actual) == len(expected)
        and {row[:3]: row[3:] for row in actual} == expected
    )
    backtest_df.explain()
    assert "sort_array" not in capsys.readouterr().out
