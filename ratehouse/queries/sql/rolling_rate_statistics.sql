WITH
-- include points
SELECT base_currency, currency_id, date, count(*) OVER w AS points, avg(rate) OVER w AS mean_rate,
       min(rate) OVER w AS low_rate, max(rate) OVER w AS high_rate,
       stddev_samp(rate) OVER w * (low_rate < high_rate)::INT AS stddev_rate
FROM points
WINDOW w AS (PARTITION BY base_currency, currency_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
