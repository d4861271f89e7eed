WITH
-- include points
SELECT base_currency, date, count(*) AS currencies,
       100 * exp(sum(avg(move)) OVER (PARTITION BY base_currency ORDER BY date)) AS strength
FROM returns LEFT JOIN dim_currency USING (currency_id)
WHERE short_code IS DISTINCT FROM base_currency
GROUP BY base_currency, date
