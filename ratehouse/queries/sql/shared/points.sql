-- The first stored usable rate of each base, currency and day, and the return since the day before.
points AS (
    SELECT base_currency, currency_id, date, rate, fact_id
    FROM fact_exchange_rate JOIN dim_date USING (date_id)
    WHERE base_currency IS NOT NULL AND isfinite(rate) AND rate > 0
    QUALIFY row_number() OVER (PARTITION BY base_currency, currency_id, date ORDER BY fact_id) = 1
),
returns AS (
    SELECT today.*, before.rate AS previous_rate, ln(today.rate / before.rate) AS move
    FROM points today
    JOIN points before
      ON before.base_currency = today.base_currency
     AND before.currency_id = today.currency_id
     AND before.date = today.date - 1
)
