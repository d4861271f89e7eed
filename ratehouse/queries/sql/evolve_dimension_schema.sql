WITH
-- include records,
newest AS (
    SELECT id, item FROM latest_records QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY response_id DESC, pos DESC
    ) = 1
)
SELECT dim_currency.*, item ->> 'issuer_region' AS issuer_region, item ->> 'unit_name' AS unit_name
FROM dim_currency LEFT JOIN newest ON id = currency_id
