SELECT batch_id, fact_id, 'date_id' AS column_name FROM staged_facts WHERE date_id IS NULL
UNION ALL
SELECT batch_id, fact_id, 'currency_id' FROM staged_facts WHERE currency_id IS NULL
