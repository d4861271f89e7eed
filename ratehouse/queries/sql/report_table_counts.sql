SELECT * FROM (VALUES
    ('dim_currency', (SELECT count(*) FROM dim_currency)),
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('fact_exchange_rate', (SELECT count(*) FROM fact_exchange_rate))
) counts (table_name, total_rows)
