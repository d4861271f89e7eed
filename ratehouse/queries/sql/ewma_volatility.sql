WITH
-- include points,
squares AS (
    SELECT base_currency, currency_id, list(date ORDER BY date) AS dates, list(move * move ORDER BY date) AS squared
    FROM returns GROUP BY ALL
)
SELECT base_currency, currency_id, unnest(dates) AS date,
       sqrt(unnest([
           list_reduce(squared[:n], lambda before, latest: 0.94 * before + 0.06 * latest)
           FOR n IN generate_series(1, len(dates))
       ])) AS volatility
FROM squares
