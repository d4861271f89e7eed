WITH RECURSIVE
-- include edges,
links AS (
    SELECT date, source, target, rate AS factor, false AS is_reverse FROM edges WHERE source <> target
    UNION ALL
    SELECT date, target, source, 1 / rate, true FROM edges WHERE source <> target
),
reached (date, currency_code, hops, via, usd_rate) USING KEY (date, currency_code) AS (
    SELECT DISTINCT date, source, 0, NULL::VARCHAR, 1::DOUBLE FROM links WHERE source = 'USD'
    UNION ALL
    SELECT l.date, l.target, min(r.hops) + 1, min(l.source),
           first(r.usd_rate * l.factor ORDER BY l.source, l.is_reverse)
    FROM reached r JOIN links l ON l.date = r.date AND l.source = r.currency_code
    ANTI JOIN recurring.reached seen ON seen.date = l.date AND seen.currency_code = l.target
    GROUP BY l.date, l.target
)
SELECT * FROM (SELECT DISTINCT date, source AS currency_code FROM links) LEFT JOIN reached USING (date, currency_code)
