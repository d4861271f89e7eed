WITH
-- include records
SELECT * EXCLUDE (item) FROM records
