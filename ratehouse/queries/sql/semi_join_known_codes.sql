SELECT batch_id, pos, base_currency, date, currency_code, rate
FROM staged_quotes SEMI JOIN dim_currency ON short_code = currency_code
