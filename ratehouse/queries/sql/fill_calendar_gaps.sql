WITH
-- include points,
calendar AS (
    SELECT base_currency, currency_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM points GROUP BY base_currency, currency_id
)
SELECT c.*, p.rate, p.date AS source_date, p.date < c.date AS is_filled
FROM calendar c
ASOF JOIN points p ON c.base_currency = p.base_currency AND c.currency_id = p.currency_id AND c.date >= p.date
