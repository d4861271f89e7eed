SELECT base_currency, currency_code, date_trunc('week', date)::DATE AS week_start, count(*) AS quotes,
       first(rate ORDER BY date, timestamp, batch_id, pos) AS open_rate,
       last(rate ORDER BY date, timestamp, batch_id, pos) AS close_rate,
       min(rate) AS low_rate, max(rate) AS high_rate
FROM (SELECT DISTINCT * FROM staged_quotes)
WHERE base_currency IS NOT NULL AND isfinite(rate) AND rate > 0
GROUP BY ALL
