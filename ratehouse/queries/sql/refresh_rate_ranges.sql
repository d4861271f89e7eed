SELECT base_currency, currency_id, count(*) AS fact_count, min(rate) FILTER (isfinite(rate)) AS min_rate,
       max(rate) FILTER (isfinite(rate)) AS max_rate, max_rate - min_rate AS rate_variance
FROM (FROM fact_exchange_rate UNION ALL BY NAME FROM staged_facts)
WHERE base_currency IS NOT NULL AND currency_id IS NOT NULL
GROUP BY base_currency, currency_id
