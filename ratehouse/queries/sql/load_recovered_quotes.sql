WITH
-- include facts_from_quotes,
-- include refreshed_currencies,
recovered AS (
    FROM (FROM new_quotes ANTI JOIN dim_currency ON short_code = currency_code) q
    JOIN refreshed c ON short_code = currency_code
    WHERE NOT EXISTS (
        FROM new_facts f
        WHERE f.date = q.date AND f.currency_id = c.currency_id AND f.base_currency IS NOT DISTINCT FROM q.base_currency
    )
)
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_exchange_rate) + (SELECT count(*) FROM new_facts)
           + row_number() OVER (ORDER BY date, base_currency NULLS LAST, currency_id) AS fact_id,
       date_id, date, currency_id, rate, base_currency, timestamp
FROM recovered JOIN all_dates USING (date)
