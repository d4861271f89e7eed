SELECT * FROM fact_exchange_rate ORDER BY rate DESC NULLS LAST, fact_id
