WITH
-- include points
SELECT p.base_currency, p.currency_id, p.date, p.rate, q.date AS previous_date, q.rate AS previous_rate,
       p.rate / q.rate - 1 AS relative_change
FROM points p
ASOF LEFT JOIN points q ON p.base_currency = q.base_currency AND p.currency_id = q.currency_id AND p.date > q.date
