SELECT fact_id, short_code AS currency_code, rate, base_currency
FROM fact_exchange_rate JOIN dim_currency USING (currency_id)
