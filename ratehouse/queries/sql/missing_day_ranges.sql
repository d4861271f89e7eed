WITH
-- include stored_days,
calendar AS (
    SELECT base_currency, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM stored_days WHERE base_currency IS NOT NULL GROUP BY base_currency
),
missing AS (
    SELECT *, date - row_number() OVER (PARTITION BY base_currency ORDER BY date)::INT AS run
    FROM calendar ANTI JOIN stored_days USING (base_currency, date)
)
SELECT base_currency, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days
FROM missing GROUP BY base_currency, run
