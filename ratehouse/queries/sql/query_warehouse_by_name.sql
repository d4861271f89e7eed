WITH
-- include facts_from_quotes,
facts AS (
    SELECT 'before' AS stage, base_currency, currency_id, date, rate
    FROM fact_exchange_rate JOIN dim_date USING (date_id)
    UNION ALL
    SELECT unnest(['after', 'reopened']), base_currency, currency_id, date, rate
    FROM (FROM fact_exchange_rate JOIN all_dates USING (date_id) UNION ALL BY NAME FROM new_facts)
)
SELECT stage, base_currency, currency_id, count(*) AS fact_count, max(date) AS last_date,
       max(rate) FILTER (isfinite(rate)) - min(rate) FILTER (isfinite(rate)) AS rate_variance
FROM facts JOIN dim_currency USING (currency_id)
GROUP BY stage, base_currency, currency_id
