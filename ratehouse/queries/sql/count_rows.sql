SELECT count(*) AS total_rows FROM fact_exchange_rate
