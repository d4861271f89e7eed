WITH
-- include same_day_pairs
SELECT * FROM pairs
