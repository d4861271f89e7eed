WITH
-- include facts_from_quotes
SELECT * FROM new_facts
