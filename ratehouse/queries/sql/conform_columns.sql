SELECT id AS currency_id, * EXCLUDE (record_id, id, remark), NULL::VARCHAR AS thousands_separator FROM staged_currencies
