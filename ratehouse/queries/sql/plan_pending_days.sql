WITH
-- include stored_days,
bases AS (SELECT requested_base FROM snapshot_responses UNION SELECT requested_base FROM marks UNION SELECT 'USD'),
days AS (
    SELECT *,
           unnest(
               generate_series(coalesce(high_water_mark + 1, DATE '1996-01-01'), DATE '2002-01-07', INTERVAL 1 DAY)
           )::DATE
               AS requested_date
    FROM bases LEFT JOIN marks USING (requested_base)
)
SELECT requested_base, requested_date, requested_date::VARCHAR AS request_text, high_water_mark FROM days
