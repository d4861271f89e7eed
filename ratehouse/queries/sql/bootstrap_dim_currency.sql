WITH
-- include records
SELECT * FROM batch
WHERE (SELECT count(*) = count(DISTINCT currency_id) AND count(short_code) = count(DISTINCT short_code) FROM batch)
