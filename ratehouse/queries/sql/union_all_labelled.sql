SELECT 'fact_exchange_rate' AS table_name, * FROM fact_exchange_rate
UNION ALL
SELECT 'staged_facts', * EXCLUDE (batch_id) FROM staged_facts
