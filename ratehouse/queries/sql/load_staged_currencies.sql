WITH
-- include coerced_currencies,
latest AS (
    FROM coerced WHERE bad_columns IS NULL AND currency_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY currency_id)
),
unrivalled AS (FROM latest QUALIFY count(short_code) OVER (PARTITION BY short_code) <= 1),
accepted AS (
    SELECT * EXCLUDE (record_id, bad_columns) FROM unrivalled r
    WHERE NOT EXISTS (FROM dim_currency d WHERE d.short_code = r.short_code AND d.currency_id <> r.currency_id)
)
SELECT * FROM accepted UNION ALL SELECT * FROM dim_currency ANTI JOIN accepted USING (currency_id)
