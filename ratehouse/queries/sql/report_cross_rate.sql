WITH
-- include same_day_pairs
SELECT date, 'EUR' AS currency_1, rate_1, 'GBP' AS currency_2, rate_2,
       rate_1 / nullif(rate_2, 0) AS exchange_rate_ratio, base_currency
FROM pairs JOIN dim_date USING (date_id)
ORDER BY date, fact_id_1, fact_id_2
