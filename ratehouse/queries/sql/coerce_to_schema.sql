WITH
-- include coerced_currencies
SELECT * FROM coerced
