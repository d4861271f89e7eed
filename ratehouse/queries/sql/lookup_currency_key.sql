SELECT batch_id, pos, base_currency, date, currency_code, rate, currency_id
FROM staged_quotes LEFT JOIN dim_currency ON short_code = currency_code
