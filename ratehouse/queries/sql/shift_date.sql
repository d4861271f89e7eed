WITH
-- include stored_days
SELECT *, coalesce(high_water_mark + 1, DATE '1996-01-01') AS resume_date FROM marks
