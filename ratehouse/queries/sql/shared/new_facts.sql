-- The keys that the `new_days` and `new_quotes` get in the stored warehouse.
all_dates AS (
    SELECT date_id, date FROM dim_date
    UNION ALL
    SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY date), date
    FROM (SELECT date FROM new_days EXCEPT SELECT date FROM dim_date)
),
new_facts AS (
    SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_exchange_rate)
               + row_number() OVER (ORDER BY date, base_currency NULLS LAST, pos) AS fact_id,
           date_id, date, currency_id, rate, base_currency, timestamp
    FROM new_quotes JOIN dim_currency ON short_code = currency_code JOIN all_dates USING (date)
)
