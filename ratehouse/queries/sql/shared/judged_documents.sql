-- The documents with their faults, given the `known` currencies.
-- include documents,
judged AS (
    SELECT * REPLACE (coalesce(fault, CASE WHEN response_id IN (
        SELECT response_id FROM entries JOIN known ON short_code = currency_code WHERE text IS NOT NULL AND rate IS NULL
    ) THEN 'bad_rate' END) AS fault)
    FROM documents
)
