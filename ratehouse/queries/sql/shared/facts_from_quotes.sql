-- include stored_days,
new_days AS (SELECT date FROM staged_quotes),
new_quotes AS (
    SELECT base_currency, date, currency_code, min(pos) AS pos,
           last(rate ORDER BY pos) AS rate, last(timestamp ORDER BY pos) AS timestamp
    FROM (
        SELECT * FROM staged_quotes q
        WHERE NOT EXISTS (
            FROM stored_days s WHERE s.date = q.date AND s.base_currency IS NOT DISTINCT FROM q.base_currency
        )
        QUALIFY batch_id = min(batch_id) OVER (PARTITION BY base_currency, date)
    )
    GROUP BY base_currency, date, currency_code
),
-- include new_facts
