-- What a stream of all responses loads. Its keys depend on how the stream is cut, so they are left out.
WITH known AS (FROM dim_currency),
-- include judged_documents,
-- include stored_days,
due AS (SELECT *, response_id AS precedence FROM judged),
-- include facts_from_documents
SELECT * EXCLUDE (fact_id, date_id) FROM new_facts
