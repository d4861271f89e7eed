SELECT fact_id, date, year, month, short_code AS currency_code, name AS currency_name, rate, base_currency, timestamp
FROM fact_exchange_rate JOIN dim_date USING (date_id) JOIN dim_currency USING (currency_id)
