WITH
-- include stored_days
SELECT requested_base,
       unnest(
           generate_series(coalesce(high_water_mark + 1, DATE '1996-01-01'), DATE '2002-01-07', INTERVAL 1 DAY)
       )::DATE
           AS requested_date
FROM marks
