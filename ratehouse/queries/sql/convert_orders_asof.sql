WITH
-- include edges,
wanted AS (SELECT *, o_orderdate::DATE AS order_day, unnest(['EUR', 'GBP', 'JPY']) AS currency_code FROM orders)
SELECT o_orderkey, currency_code, date AS rate_date, rate, o_totalprice * rate AS amount
FROM wanted ASOF LEFT JOIN (FROM edges WHERE source = 'USD') ON currency_code = target AND order_day >= date
