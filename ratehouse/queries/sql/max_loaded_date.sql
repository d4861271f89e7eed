WITH
-- include stored_days
SELECT * FROM marks
