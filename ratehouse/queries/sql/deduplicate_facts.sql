SELECT * FROM fact_exchange_rate
QUALIFY base_currency IS NULL OR fact_id = min(fact_id) OVER (PARTITION BY base_currency, date_id, currency_id)
