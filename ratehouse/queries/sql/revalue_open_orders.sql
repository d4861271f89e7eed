WITH
-- include edges,
usd_rates AS (SELECT target, date, rate FROM edges WHERE source = 'USD'),
line_months AS (
    SELECT l_extendedprice * (1 - l_discount) AS worth, o_orderdate::DATE AS ordered, l_shipdate::DATE AS shipped,
           last_day(unnest(generate_series(date_trunc('month', o_orderdate), l_shipdate, INTERVAL 1 MONTH))) AS month_end
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE isfinite(l_extendedprice) AND isfinite(l_discount)
),
open_lines AS (SELECT *, unnest(['EUR', 'GBP', 'JPY']) AS currency_code FROM line_months WHERE month_end < shipped)
SELECT currency_code, month_end, count(*) AS open_lines, count(*) - count(booked.rate) AS unrated_lines,
       coalesce(fsum(worth * booked.rate), 0) AS booked_value,
       coalesce(fsum(worth * closing.rate) FILTER (booked.rate IS NOT NULL), 0) AS closing_value,
       coalesce(fsum(worth * (closing.rate - booked.rate)), 0) AS unrealised_gain
FROM open_lines
ASOF LEFT JOIN usd_rates booked ON booked.target = currency_code AND ordered >= booked.date
ASOF LEFT JOIN usd_rates closing ON closing.target = currency_code AND month_end >= closing.date
GROUP BY currency_code, month_end
