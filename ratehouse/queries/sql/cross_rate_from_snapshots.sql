WITH known AS (FROM dim_currency),
-- include judged_documents,
counted AS (
    FROM judged WHERE fault IS NULL AND base_currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY base_currency, date ORDER BY requested_date, response_id) = 1
),
quotes AS (FROM entries SEMI JOIN known ON short_code = currency_code)
SELECT base_currency, date, a.rate AS rate_1, b.rate AS rate_2, a.rate / nullif(b.rate, 0) AS exchange_rate_ratio
FROM counted JOIN quotes a USING (response_id) JOIN quotes b USING (response_id)
WHERE a.currency_code = 'EUR' AND b.currency_code = 'GBP'
ORDER BY date, base_currency
