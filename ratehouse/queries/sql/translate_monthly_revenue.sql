WITH
-- include points,
sales AS (
    SELECT date_trunc('month', l_shipdate)::DATE AS month_start, sum(l_extendedprice * (1 - l_discount)) AS revenue_usd
    FROM lineitem WHERE isfinite(l_extendedprice) AND isfinite(l_discount) GROUP BY ALL
),
means AS (
    SELECT date_trunc('month', date)::DATE AS month_start, currency_id, avg(rate) AS mean_rate
    FROM points WHERE base_currency = 'USD' GROUP BY ALL
)
SELECT m.month_start, m.currency_id, revenue_usd, m.mean_rate, revenue_usd * m.mean_rate AS revenue,
       revenue_usd * earlier.mean_rate AS constant_revenue
FROM sales
JOIN means m USING (month_start)
LEFT JOIN means earlier ON earlier.currency_id = m.currency_id AND earlier.month_start = m.month_start - INTERVAL 1 YEAR
