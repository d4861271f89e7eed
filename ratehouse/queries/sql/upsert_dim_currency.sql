WITH
-- include refreshed_currencies
SELECT * FROM refreshed
