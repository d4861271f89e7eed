WITH
-- include points
SELECT fact_id, base_currency, currency_id, date, rate, median(rate) OVER w AS median_rate
FROM points
WINDOW w AS (
    PARTITION BY base_currency, currency_id ORDER BY date
    RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND INTERVAL 5 DAYS FOLLOWING
)
QUALIFY count(*) OVER w >= 5 AND (rate > 2 * median_rate OR rate < median_rate / 2)
