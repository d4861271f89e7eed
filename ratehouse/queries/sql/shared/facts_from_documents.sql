-- The facts that the `due` documents add; the least `precedence` wins a base and day.
new_days AS (
    SELECT * FROM due
    WHERE fault IS NULL AND NOT EXISTS (
        FROM stored_days s WHERE s.date = due.date AND s.base_currency IS NOT DISTINCT FROM due.base_currency
    )
    QUALIFY row_number() OVER (PARTITION BY base_currency, date ORDER BY precedence) = 1
),
new_quotes AS (SELECT * FROM new_days JOIN entries USING (response_id)),
-- include new_facts
