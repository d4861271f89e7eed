WITH
-- include documents
SELECT response_id, pos, currency_code, rate FROM entries
