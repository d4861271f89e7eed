SELECT * FROM fact_exchange_rate UNION ALL SELECT * EXCLUDE (batch_id) FROM staged_facts
