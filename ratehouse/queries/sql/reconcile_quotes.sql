WITH
-- include stored_days,
shared_days AS (
    SELECT base_currency, date FROM staged_quotes WHERE base_currency IS NOT NULL INTERSECT FROM stored_days
),
held AS (
    SELECT base_currency, date, short_code AS currency_code, first(rate ORDER BY fact_id) AS stored_rate,
           true AS is_stored
    FROM fact_exchange_rate JOIN dim_date USING (date_id) JOIN dim_currency USING (currency_id)
    WHERE short_code IS NOT NULL GROUP BY ALL
),
offered AS (
    SELECT base_currency, date, currency_code, last(rate ORDER BY batch_id, pos) AS staged_rate, true AS is_staged
    FROM staged_quotes GROUP BY ALL
)
SELECT base_currency, date, currency_code, stored_rate, staged_rate,
       CASE WHEN is_staged IS NULL THEN 'only_stored' WHEN is_stored IS NULL THEN 'only_staged'
            WHEN stored_rate IS NOT DISTINCT FROM staged_rate THEN 'same' ELSE 'changed' END AS status
FROM (FROM held FULL JOIN offered USING (base_currency, date, currency_code))
SEMI JOIN shared_days USING (base_currency, date)
