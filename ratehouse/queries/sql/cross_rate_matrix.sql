WITH
-- include edges,
listed AS (FROM edges WHERE target IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF'))
SELECT source AS base_currency, date, a.target AS currency_1, b.target AS currency_2,
       a.rate / b.rate AS exchange_rate_ratio
FROM listed a JOIN listed b USING (date, source)
WHERE a.target <> b.target
