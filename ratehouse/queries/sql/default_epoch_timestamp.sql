WITH
-- include documents
SELECT response_id, timestamp FROM documents WHERE fault IS NULL
