WITH
-- include points
SELECT base_currency, currency_id, date_trunc('month', date)::DATE AS month_start, count(*) AS points,
       arg_min(rate, date) AS open_rate, arg_max(rate, date) AS close_rate,
       min(rate) AS low_rate, max(rate) AS high_rate, avg(rate) AS mean_rate
FROM points GROUP BY ALL
