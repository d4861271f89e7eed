WITH
-- include stored_days
SELECT * FROM stored_days
