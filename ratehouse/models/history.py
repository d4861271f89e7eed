"""Point-in-time features for each return. Features use only earlier days, which prevents look-ahead bias."""

from pyspark.sql import DataFrame

from ratehouse.operators import series
from ratehouse.operators.series import PRECEDING_WINDOW, SERIES_WINDOW_SPEC
from ratehouse.star import StarSchema

# Cap absolute returns so that one misplaced decimal point does not inflate a series' volatility for weeks.
MOVE_CAP = 0.05

# Absolute daily return assumed for a series with no history.
DEFAULT_MOVE = 0.01

# Window size of each rolling mean, as a number of preceding returns.
MOVE_SPANS = {"recent_move": 5, "typical_move": 20, "yearly_move": 365}


def returns_with_history(star: StarSchema) -> DataFrame:
    """Compute returns with their trailing mean absolute returns and the previous day's `last_return` (0 if missing).

    Each rolling mean uses the difference of two cumulative sums, so its cost is independent of the window size.
    """
    cumulative_df = series.compute_log_returns(series.get_points(star)).selectExpr(
        "*",
        f"count(*) {PRECEDING_WINDOW} AS moves",
        f"sum(least(abs(log_return), {MOVE_CAP}D)) {PRECEDING_WINDOW} AS moved",
    )

    def build_rolling_mean(window_size: int) -> str:
        rolling_sum = f"moved - coalesce(lag(moved, {window_size}) OVER ({SERIES_WINDOW_SPEC}), 0)"
        return f"if(moves = 0, {DEFAULT_MOVE}D, ({rolling_sum}) / least(moves, {window_size}))"

    return cumulative_df.selectExpr(
        "* EXCEPT (moves, moved)",
        f"if(lag(date) OVER ({SERIES_WINDOW_SPEC}) = date - 1, lag(log_return) OVER ({SERIES_WINDOW_SPEC}), 0) AS last_return",
        *(
            f"{build_rolling_mean(window_size)} AS {name}"
            for name, window_size in MOVE_SPANS.items()
        ),
    )
