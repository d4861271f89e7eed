WITH
-- include documents
SELECT response_id, requested_base, requested_date FROM documents WHERE len(codes) > 0
