WITH facts AS (
    SELECT 'fact_exchange_rate' AS table_name, fact_id, date_id, currency_id FROM fact_exchange_rate
    UNION ALL
    SELECT 'staged_facts', fact_id, date_id, currency_id FROM staged_facts
)
SELECT table_name, fact_id, 'date_id' AS column_name, date_id AS missing_id
FROM facts ANTI JOIN dim_date USING (date_id) WHERE date_id IS NOT NULL
UNION ALL
SELECT table_name, fact_id, 'currency_id', currency_id
FROM facts ANTI JOIN dim_currency USING (currency_id) WHERE currency_id IS NOT NULL
