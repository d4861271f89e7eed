SELECT * FROM fact_exchange_rate WHERE date_id = (SELECT date_id FROM dim_date ORDER BY date DESC LIMIT 1)
