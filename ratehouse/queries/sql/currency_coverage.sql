SELECT currency_id, short_code, count(fact_id) AS fact_count, count(DISTINCT date) AS quoted_days,
       count(DISTINCT base_currency) AS bases, min(date) AS first_date, max(date) AS last_date,
       CASE WHEN count(fact_id) = 0 THEN 'never'
            WHEN max(date) = (SELECT max(date) FROM dim_date) THEN 'current'
            ELSE 'lapsed' END AS status
FROM dim_currency LEFT JOIN (FROM fact_exchange_rate JOIN dim_date USING (date_id)) USING (currency_id)
GROUP BY currency_id, short_code
