WITH
-- include documents
SELECT response_id, base_currency, date_text, stated_timestamp, len(codes)::INT AS rates FROM documents
