SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1] AS grain, year, month, count(*) AS fact_count,
       count(DISTINCT date) AS loaded_days, count(DISTINCT currency_id) AS currencies,
       count(DISTINCT base_currency) AS bases,
       count(*) FILTER (rate IS NULL OR NOT isfinite(rate) OR rate <= 0) AS unusable_rates
FROM fact_exchange_rate JOIN dim_date USING (date_id)
GROUP BY ROLLUP (year, month)
