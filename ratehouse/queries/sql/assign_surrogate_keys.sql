WITH
-- include facts_from_quotes
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_exchange_rate)
           + row_number() OVER (ORDER BY date, base_currency NULLS LAST, pos) AS fact_id,
       date, base_currency, pos, currency_code
FROM new_quotes SEMI JOIN dim_currency ON short_code = currency_code
