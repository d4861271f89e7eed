WITH
-- include edges,
baselines AS (
    SELECT source AS base_currency, target AS currency_code, max(date) AS stored_date,
           arg_max(rate, date) AS stored_rate
    FROM edges GROUP BY ALL
)
SELECT DISTINCT batch_id, pos, base_currency, currency_code, date, rate, stored_date, stored_rate
FROM staged_quotes JOIN baselines USING (base_currency, currency_code)
WHERE isfinite(rate) AND rate > 0 AND date > stored_date AND abs(rate / stored_rate - 1) > 0.05
