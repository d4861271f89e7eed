WITH
-- include edges
SELECT source AS source_base, date, quote.target AS currency_code, quote.rate / euro.rate AS rate
FROM edges quote JOIN edges euro USING (date, source)
WHERE euro.target = 'EUR'
