WITH RECURSIVE
-- include edges,
routes (date, code, exchanges, amount) AS (
    SELECT date, target, 1, rate FROM edges WHERE source = 'USD' AND target <> 'USD'
    UNION ALL
    SELECT r.date, e.target, r.exchanges + 1, max(r.amount * e.rate)
    FROM routes r JOIN edges e ON e.date = r.date AND e.source = r.code
    WHERE e.source <> e.target AND r.exchanges < 4
    GROUP BY ALL
)
SELECT date, code AS currency_code, max(amount) AS best_rate, max(amount) FILTER (exchanges = 1) AS direct_rate
FROM routes WHERE code <> 'USD' GROUP BY ALL
