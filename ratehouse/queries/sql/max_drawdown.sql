WITH
-- include points,
peaks AS (SELECT *, max(rate) OVER (PARTITION BY base_currency, currency_id ORDER BY date) AS peak_rate FROM points)
SELECT base_currency, currency_id, 1 - rate / peak_rate AS drawdown,
       min(date) OVER (PARTITION BY base_currency, currency_id, peak_rate) AS peak_date,
       peak_rate, date AS trough_date, rate AS trough_rate
FROM peaks
QUALIFY row_number() OVER (PARTITION BY base_currency, currency_id ORDER BY drawdown DESC, date) = 1
