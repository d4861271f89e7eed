WITH
-- include points
SELECT base_currency, currency_id, short_code AS currency_code, date, rate,
       ((SELECT max(date) FROM dim_date) - date)::INT AS age_days
FROM points LEFT JOIN dim_currency USING (currency_id)
QUALIFY date = max(date) OVER (PARTITION BY base_currency, currency_id)
