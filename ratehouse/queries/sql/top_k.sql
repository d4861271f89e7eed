WITH
-- include ranges
SELECT * FROM ranges ORDER BY rate_variance DESC NULLS LAST, currency_code NULLS LAST, base_currency LIMIT 5
