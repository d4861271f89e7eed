WITH
-- include ranges
SELECT * FROM ranges
