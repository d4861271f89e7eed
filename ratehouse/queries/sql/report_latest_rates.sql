WITH last_day AS (FROM dim_date ORDER BY date DESC LIMIT 1)
SELECT date, short_code AS currency_code, rate, base_currency
FROM last_day JOIN fact_exchange_rate USING (date_id) JOIN dim_currency USING (currency_id)
ORDER BY rate DESC NULLS LAST, currency_code NULLS LAST, fact_id
