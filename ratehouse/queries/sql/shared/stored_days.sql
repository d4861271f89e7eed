stored_days AS (
    SELECT DISTINCT base_currency, date FROM fact_exchange_rate JOIN dim_date USING (date_id)
),
marks AS (
    SELECT base_currency AS requested_base, max(date) AS high_water_mark
    FROM fact_exchange_rate LEFT JOIN dim_date USING (date_id)
    WHERE base_currency IS NOT NULL GROUP BY ALL
)
