SELECT batch_id, pos, base_currency, date, currency_code, rate, date_id
FROM staged_quotes LEFT JOIN dim_date USING (date)
