WITH
-- include documents
SELECT response_id, requested_date, date FROM documents WHERE len(codes) > 0
