WITH known AS (FROM dim_currency),
-- include judged_documents,
-- include stored_days,
reasons AS (
    SELECT *, coalesce(fault, CASE
        WHEN EXISTS (FROM stored_days s WHERE s.date = j.date AND s.base_currency IS NOT DISTINCT FROM j.base_currency)
          OR row_number() OVER (PARTITION BY fault, base_currency, date ORDER BY requested_date, response_id) > 1
        THEN 'duplicate_date' END) AS reason
    FROM judged j
),
pending AS (
    SELECT requested_base,
           unnest(
               generate_series(coalesce(high_water_mark + 1, DATE '1996-01-01'), DATE '2002-01-07', INTERVAL 1 DAY)
           )::DATE
               AS requested_date
    FROM (SELECT DISTINCT requested_base FROM snapshot_responses) LEFT JOIN marks USING (requested_base)
)
SELECT requested_base, requested_date, reason, count(*) AS responses, first(body ORDER BY response_id) AS body
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 'fetch_failed', 0, NULL FROM pending ANTI JOIN snapshot_responses USING (requested_base, requested_date)
