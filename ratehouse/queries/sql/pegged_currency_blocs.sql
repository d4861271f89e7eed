WITH RECURSIVE
-- include edges,
pegs AS (
    SELECT source, target
    FROM edges WHERE source <> target GROUP BY ALL HAVING count(*) >= 20 AND max(rate) <= 1.002 * min(rate)
),
links AS (SELECT source, target FROM pegs UNION SELECT target, source FROM pegs),
joined (code, other) AS (
    SELECT source, source FROM links
    UNION
    SELECT code, target FROM joined JOIN links ON source = other
)
SELECT code AS currency_code, min(other) AS bloc, count(*) AS bloc_size FROM joined GROUP BY code
