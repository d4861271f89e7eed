SELECT DISTINCT batch_id, a.pos AS pos_1, b.pos AS pos_2, base_currency, date, a.rate AS rate_1, b.rate AS rate_2,
       a.rate / nullif(b.rate, 0) AS exchange_rate_ratio
FROM staged_quotes a JOIN staged_quotes b USING (batch_id, base_currency, date)
WHERE a.currency_code = 'EUR' AND b.currency_code = 'GBP'
