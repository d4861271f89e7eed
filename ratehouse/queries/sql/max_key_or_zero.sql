SELECT table_name, coalesce(highest_key, 0) AS highest_key FROM (VALUES
    ('dim_currency', (SELECT max(currency_id) FROM dim_currency)),
    ('dim_date', (SELECT max(date_id) FROM dim_date)),
    ('fact_exchange_rate', (SELECT max(fact_id) FROM fact_exchange_rate))
) highest (table_name, highest_key)
