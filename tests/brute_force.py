"""Brute-force checks for results that cannot be expressed in SQL. Each takes a query result and its dataset."""

import math
from collections.abc import Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from ratehouse.queries.duckdb_sql import statement
from tests.comparing import run_duckdb

SERIES_KEY = ["base_currency", "currency_id"]
LAST_TRAINING_DAY = date(2001, 11, 30)

# Minimum number of held-out rows needed to evaluate model quality reliably.
MIN_SAMPLE_ROWS = 5000

Edge = tuple[str, str, float]


def solve_least_squares_rates(edges: Iterable[Edge]) -> dict[str, float]:
    """Compute one day's consensus rates from USD with a dense least-squares solver."""
    edges, connected, prev_size = (
        [edge for edge in edges if edge[0] != edge[1]],
        {"USD"},
        0,
    )
    while prev_size < len(connected):
        prev_size = len(connected)
        connected.update(
            *[edge[:2] for edge in edges if connected.intersection(edge[:2])]
        )
    codes = np.array(sorted(connected - {"USD"}))
    if not codes.size:
        return {}
    design_matrix = [
        (codes == target) * 1.0 - (codes == source) for source, target, _ in edges
    ]
    log_rates = np.linalg.lstsq(design_matrix, [math.log(rate) for *_, rate in edges])[
        0
    ]
    return dict(zip(codes.tolist(), np.exp(log_rates), strict=True))


def assert_valid_cycle(
    edges: Iterable[Edge], has_cycle: bool, codes: list[str] | None, gain: float | None
) -> None:
    """Check one day's arbitrage result against Floyd-Warshall, and verify the reported cycle and its gain."""
    net_rates = {
        (source, target): rate * 0.995
        for source, target, rate in edges
        if source != target
    }
    code_to_index = {
        code: i for i, code in enumerate({code for pair in net_rates for code in pair})
    }
    max_log_gain = np.full((len(code_to_index), len(code_to_index)), -np.inf)
    for (source, target), rate in net_rates.items():
        max_log_gain[code_to_index[source], code_to_index[target]] = math.log(rate)
    for k in range(len(code_to_index)):
        if (max_log_gain.diagonal() > 0).any():
            break
        max_log_gain = np.maximum(
            max_log_gain, max_log_gain[:, [k]] + max_log_gain[[k], :]
        )
    assert has_cycle == (max_log_gain.diagonal() > 0).any()
    if has_cycle:
        codes = list(codes)
        assert len(set(codes)) == len(codes) > 1
        assert gain > 1
        assert gain == pytest.approx(
            math.prod(net_rates[pair] for pair in pairwise([*codes, codes[0]])),
            rel=1e-9,
        )
    else:
        assert codes is None and pd.isna(gain)


def display_text(
    rate,
    precision=None,
    symbol=None,
    symbol_first=None,
    decimal_mark=None,
    thousands_separator=None,
):
    if rate is None or not 0 < rate < 1e15:
        return None
    decimal_places = precision if precision in range(9) else 2
    amount = (Decimal(repr(rate)) * 1000).quantize(
        Decimal(10) ** -decimal_places, ROUND_HALF_UP
    )
    separators = {
        ord(","): thousands_separator or "",
        ord("."): "." if decimal_mark is None else decimal_mark,
    }
    formatted = f"{amount:,f}".translate(separators)
    return (
        formatted + (symbol or "")
        if symbol_first is False
        else (symbol or "") + formatted
    )


def assert_close_matches(result: pd.DataFrame, returns: pd.DataFrame) -> None:
    """Assert that reported correlations are correct, and that at least 90% of strong matches are near-optimal."""
    actual = result.set_index(["base_currency", "month_start", "currency_id"]).to_dict(
        "index"
    )
    near_optimal = []
    for (base, month), group in returns.groupby(
        ["base_currency", returns.date.map(lambda day: day.replace(day=1))]
    ):
        return_matrix = group.pivot(
            index="date", columns="currency_id", values="move"
        ).dropna(axis=1)
        correlations = return_matrix.loc[:, return_matrix.nunique() > 1].corr()
        if len(return_matrix) < 15 or len(correlations) < 2:
            continue
        for currency_id, row in correlations.items():
            match = actual.pop((base, month, currency_id))
            candidates = row.drop(currency_id)
            assert match["correlation"] == pytest.approx(
                candidates[match["similar_currency_id"]], abs=1e-9
            )
            if candidates.max() >= 0.9:
                near_optimal.append(match["correlation"] >= candidates.max() - 0.02)
    assert not actual
    assert sum(near_optimal) >= 0.9 * len(near_optimal)


def consensus_usd_rates(result: pd.DataFrame, data_dir: str) -> None:
    expected = {
        (day, code): rate
        for day, edges in _load_edges_by_day(data_dir).items()
        for code, rate in solve_least_squares_rates(edges).items()
    }
    assert len(result) == len(expected)
    assert result.set_index(
        ["date", "currency_code"]
    ).usd_rate.to_dict() == pytest.approx(expected, rel=1e-9, abs=0)


def arbitrage_cycles(result: pd.DataFrame, data_dir: str) -> None:
    edges_by_day = _load_edges_by_day(data_dir)
    assert sorted(result.date) == sorted(edges_by_day)
    for day, *cycle_fields in result.itertuples(index=False):
        assert_valid_cycle(edges_by_day[day], *cycle_fields)


def format_converted_amounts(result: pd.DataFrame, data_dir: str) -> None:
    columns = 'fact_id, rate, "precision", symbol, symbol_first, decimal_mark, thousands_separator'
    facts = run_duckdb(
        f"SELECT {columns} FROM fact_exchange_rate JOIN dim_currency USING (currency_id)",
        data_dir,
    )
    expected = {fact.pop("fact_id"): display_text(**fact) for fact in facts.to_pylist()}
    assert len(result) == len(expected)
    assert result.set_index("fact_id").display_text.to_dict() == expected


def approx_return_quantiles(result: pd.DataFrame, data_dir: str) -> None:
    yearly = _run_query(
        "SELECT base_currency, year(date), list(move ORDER BY move) FROM returns GROUP BY ALL",
        data_dir,
    )
    actual = result.set_index(["base_currency", "year"])
    assert len(actual) == len(yearly)
    for base, year, returns in yearly.itertuples(index=False):
        count, *estimates = actual.loc[base, year]
        assert count == len(returns) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            rank_bounds = np.clip(
                [
                    math.floor((quantile - 0.002) * count),
                    math.ceil((quantile + 0.002) * count + 1),
                ],
                1,
                len(returns),
            )
            assert (
                returns[rank_bounds[0] - 1] - 1e-14
                <= estimate
                <= returns[rank_bounds[1] - 1] + 1e-14
            )


def approx_distinct_pairs(result: pd.DataFrame, data_dir: str) -> None:
    exact_counts = _run_query(
        """SELECT year, month, count(*) AS fact_count, count(DISTINCT (base_currency, currency_id)) AS pairs
           FROM fact_exchange_rate JOIN dim_date USING (date_id) WHERE base_currency IS NOT NULL
           GROUP BY ROLLUP (year, month) HAVING count(*) > 0""",
        data_dir,
    )
    joined = _join_with_expected(result, exact_counts, ["year", "month"])
    assert list(joined.grain) == [
        ["all", "year", "month"][n] for n in joined[["year", "month"]].count(axis=1)
    ]
    assert joined.fact_count.equals(joined.fact_count_true)
    assert (
        (joined.pairs - joined.pairs_true).abs()
        <= np.maximum(2, 0.05 * joined.pairs_true)
    ).all()


def approx_similar_currencies(result: pd.DataFrame, data_dir: str) -> None:
    assert_close_matches(result, _run_query("FROM returns", data_dir))


def fit_basket_weights(result: pd.DataFrame, data_dir: str) -> None:
    basket = ["USD", "EUR", "GBP", "JPY"]
    returns = _run_query(
        "FROM returns LEFT JOIN dim_currency USING (currency_id) WHERE abs(move) <= 0.2",
        data_dir,
    )
    joined = returns[~returns.short_code.isin(basket)]
    for code in basket:
        member_returns = returns.loc[
            returns.short_code == code, ["base_currency", "date", "move"]
        ]
        joined = joined.merge(
            member_returns.rename(columns={"move": code}), on=["base_currency", "date"]
        )
    actual = result.set_index(SERIES_KEY).to_dict("index")
    for key, group in joined.groupby(SERIES_KEY):
        if len(group) >= 20:
            ridge_matrix = np.vstack([group[basket], math.sqrt(1e-8) * np.eye(4)])
            weights = np.linalg.lstsq(ridge_matrix, [*group.move, 0, 0, 0, 0])[0]
            assert list(actual.pop(key).values()) == pytest.approx(
                [len(group), *weights], abs=1e-9
            )
    assert not actual


def cluster_rate_series(result: pd.DataFrame, data_dir: str) -> None:
    features = ["drift", "mean_move", "flat_share"]
    profiles = _run_query(
        """SELECT base_currency, currency_id, avg(clipped) AS drift, avg(abs(clipped)) AS mean_move,
                  avg((clipped = 0)::INT) AS flat_share
           FROM (SELECT *, greatest(least(move, 0.1), -0.1) AS clipped FROM returns)
           GROUP BY ALL HAVING count(*) >= 20""",
        data_dir,
    )
    joined = _join_with_expected(result, profiles, SERIES_KEY)
    np.testing.assert_allclose(
        joined[features], joined[[f"{name}_true" for name in features]], atol=1e-12
    )
    if len(joined[features].drop_duplicates()) >= 5:
        z_scores = (
            (joined[features] - joined[features].mean()) / joined[features].std()
        ).fillna(0)
        centroids = z_scores.groupby(joined.cluster_id).mean()
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        squared_distances = (
            (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == joined.cluster_id).mean() >= 0.99
        assert (
            squared_distances[range(len(joined)), joined.cluster_id].sum()
            <= (z_scores.to_numpy() ** 2).sum() / 2
        )


def rate_factor_model(result: pd.DataFrame, data_dir: str) -> None:
    returns = _run_query("FROM returns WHERE base_currency = 'USD'", data_dir)
    return_matrix = (
        returns.pivot(index="date", columns="currency_id", values="move")
        .fillna(0)
        .clip(-0.1, 0.1)
    )
    vectors, values, _ = np.linalg.svd(return_matrix, full_matrices=False)
    num_factors = min(3, (values > 1e-9).sum())
    assert len(result) == num_factors * len(return_matrix)
    for i in range(num_factors):
        actual = (
            result[result.factor == i + 1].set_index("date").loc[return_matrix.index]
        )
        np.testing.assert_allclose(
            actual.score * np.sign(actual.score @ vectors[:, i]),
            vectors[:, i],
            atol=1e-6,
        )
        np.testing.assert_allclose(
            actual.explained_share, values[i] ** 2 / (values**2).sum(), rtol=1e-9
        )


def forecast_next_rate(result: pd.DataFrame, data_dir: str) -> None:
    """Check that forecasts are about as accurate as a baseline predicting a quarter of the previous day's return."""
    held_out = _run_query(
        f"""SELECT today.*, CASE WHEN abs(before.move) <= 0.1 THEN before.move / 4 ELSE 0 END AS guess
            FROM returns today
            LEFT JOIN (SELECT * REPLACE (date + 1 AS date) FROM returns) before USING (base_currency, currency_id, date)
            WHERE date > DATE '{LAST_TRAINING_DAY}'""",
        data_dir,
    )
    joined = _join_with_expected(result, held_out, [*SERIES_KEY, "date"])
    assert joined.actual_rate.equals(joined.rate)
    assert joined.forecast_rate.between(0, math.inf, inclusive="neither").all()
    if len(joined) >= MIN_SAMPLE_ROWS:
        errors = (
            np.log(joined.forecast_rate / joined.actual_rate),
            joined.guess - joined.move,
        )
        model_loss, baseline_loss = (
            error.abs().clip(upper=0.1).mean() for error in errors
        )
        assert model_loss <= 1.015 * baseline_loss


def predict_large_moves(result: pd.DataFrame, data_dir: str) -> None:
    """Check calibration, and that ROC AUC is about as high as for the mean of the last 20 absolute returns."""
    held_out = _run_query(
        f"""SELECT *, coalesce(avg(least(abs(move), 0.05)) OVER (
                PARTITION BY base_currency, currency_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
            ), 0.01) AS guess
            FROM returns QUALIFY date > DATE '{LAST_TRAINING_DAY}'""",
        data_dir,
    )
    joined = _join_with_expected(result, held_out, [*SERIES_KEY, "date"])
    assert joined.is_large.equals(joined.move.abs() > 0.01)
    assert joined.probability.between(0, 1).all()
    if len(joined) >= MIN_SAMPLE_ROWS:
        assert joined.probability.mean() == pytest.approx(
            joined.is_large.mean(), abs=0.1
        )
        assert (
            area_under_roc(joined.probability, joined.is_large)
            >= area_under_roc(joined.guess, joined.is_large) - 0.02
        )


def stream_incremental_load(result: pd.DataFrame, data_dir: str) -> None:
    """Check that fact values match exactly. Surrogate keys only need to continue the stored sequence without gaps."""
    expected = run_duckdb(
        statement("shared/facts_in_arrival_order"), data_dir
    ).to_pandas()
    joined = _join_with_expected(result, expected, [*SERIES_KEY, "date"])
    assert joined.rate.equals(joined.rate_true) and joined.timestamp.equals(
        joined.timestamp_true
    )
    max_fact_id = _run_query(
        "SELECT coalesce(max(fact_id), 0) FROM fact_exchange_rate", data_dir
    ).iat[0, 0]
    assert sorted(result.fact_id) == list(
        range(max_fact_id + 1, max_fact_id + 1 + len(result))
    )
    stored_dates = _run_query("SELECT date_id, date FROM dim_date", data_dir)
    all_dates = pd.concat([stored_dates, result[["date_id", "date"]]]).drop_duplicates()
    assert all_dates.date.is_unique and all_dates.date_id.is_unique


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positives = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (num_positives + 1) / 2) / (
        len(scores) - num_positives
    )


def _run_query(query: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query with the `points`, `returns` and `edges` CTEs in scope."""
    return run_duckdb(f"WITH {statement('shared/edges')} {query}", data_dir).to_pandas()


def _load_edges_by_day(data_dir: str) -> dict[date, list[Edge]]:
    edges_by_day = _run_query("FROM edges", data_dir).set_index("date").groupby("date")
    return {day: list(edges.itertuples(index=False)) for day, edges in edges_by_day}


def _join_with_expected(
    result: pd.DataFrame, expected: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    """Join the frames, asserting that keys match one-to-one. Overlapping expected columns get the `_true` suffix."""
    joined = result.merge(
        expected, on=join_keys, suffixes=("", "_true"), validate="one_to_one"
    )
    assert len(joined) == len(result) == len(expected)
    return joined
