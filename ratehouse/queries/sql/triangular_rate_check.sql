WITH
-- include edges,
dollar AS (FROM edges WHERE source = 'USD' AND target <> 'USD')
SELECT e.date, e.source AS base_currency, e.target AS currency_code, e.rate, far.rate / near.rate AS implied_rate
FROM edges e
JOIN dollar near ON near.date = e.date AND near.target = e.source
JOIN dollar far ON far.date = e.date AND far.target = e.target
WHERE e.source <> e.target AND abs(e.rate / implied_rate - 1) > 0.005
