WITH judged AS (
    SELECT batch_id,
           fact_id IS NULL
               OR count(*) OVER (PARTITION BY fact_id) > 1
               OR EXISTS (FROM fact_exchange_rate f WHERE f.fact_id = s.fact_id)
               OR NOT EXISTS (FROM dim_date d WHERE d.date_id = s.date_id)
               OR NOT EXISTS (FROM dim_currency c WHERE c.currency_id = s.currency_id) AS is_bad
    FROM staged_facts s
)
SELECT batch_id, count(*) AS offered_rows, count(*) FILTER (is_bad) AS bad_rows,
       CASE WHEN bool_or(is_bad) THEN 0 ELSE count(*) END AS appended_rows
FROM judged GROUP BY batch_id
