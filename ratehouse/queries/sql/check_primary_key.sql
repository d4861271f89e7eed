WITH
-- include staged_tables,
ids AS (
    SELECT 'dim_currency' AS table_name, currency_id AS key_value FROM currencies
    UNION ALL SELECT 'dim_date', date_id FROM dates
    UNION ALL SELECT 'fact_exchange_rate', fact_id FROM fact_exchange_rate
    UNION ALL SELECT 'fact_exchange_rate', fact_id FROM staged_facts
)
SELECT table_name, key_value, count(*) AS occurrences FROM ids GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL
