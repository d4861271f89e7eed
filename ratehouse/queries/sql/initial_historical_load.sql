WITH
-- include records,
known AS (
    SELECT * FROM batch
    WHERE (SELECT count(*) = count(DISTINCT currency_id) AND count(short_code) = count(DISTINCT short_code) FROM batch)
),
-- include judged_documents,
loaded AS (
    SELECT *, dense_rank() OVER (ORDER BY date) AS date_id
    FROM judged
    WHERE fault IS NULL AND requested_date BETWEEN DATE '1996-01-01' AND DATE '2002-01-07'
    QUALIFY row_number() OVER (PARTITION BY base_currency, date ORDER BY requested_date, response_id) = 1
)
SELECT row_number() OVER (ORDER BY date, base_currency NULLS LAST, pos) AS fact_id,
       date_id, date, currency_id, rate, base_currency, timestamp
FROM loaded JOIN entries USING (response_id) JOIN known ON short_code = currency_code
