WITH
-- include points,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY base_currency, currency_id ORDER BY date)
                  - row_number() OVER (PARTITION BY base_currency, currency_id, rate ORDER BY date) AS run
    FROM points LEFT JOIN dim_currency USING (currency_id)
    WHERE short_code IS DISTINCT FROM base_currency
)
SELECT base_currency, currency_id, min(date) AS run_start, max(date) AS run_end, count(*) AS points, rate
FROM numbered GROUP BY base_currency, currency_id, rate, run HAVING count(*) >= 5
