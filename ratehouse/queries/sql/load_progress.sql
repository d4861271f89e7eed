SELECT base_currency, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS loaded_days,
       count(*) AS fact_count, max(fact_id) AS max_fact_id,
       greatest(DATE '2002-01-07' - max(date), 0)::INT AS days_behind
FROM fact_exchange_rate JOIN dim_date USING (date_id)
GROUP BY base_currency
