WITH
-- include points,
years AS (
    SELECT base_currency, currency_id, year(date)::INT AS year, count(*) AS return_count,
           stddev_samp(move) * sqrt(365) AS volatility
    FROM returns GROUP BY ALL HAVING count(*) >= 20
)
SELECT *,
       row_number() OVER (
           PARTITION BY base_currency, year ORDER BY round(volatility, 9) DESC, currency_id
       )::INT AS place
FROM years
