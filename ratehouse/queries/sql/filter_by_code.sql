SELECT * FROM fact_exchange_rate WHERE currency_id IN (SELECT currency_id FROM dim_currency WHERE short_code = 'EUR')
