WITH
-- include documents
SELECT response_id, pos, currency_code, rate, base_currency, date, timestamp
FROM documents JOIN entries USING (response_id)
