WITH attempts AS (SELECT DISTINCT * FROM snapshot_responses),
days AS (SELECT requested_base, requested_date, count(*) AS tries, count(error) AS failed FROM attempts GROUP BY ALL),
errors AS (
    SELECT requested_base, error AS top_error FROM attempts WHERE error IS NOT NULL GROUP BY requested_base, error
    QUALIFY row_number() OVER (PARTITION BY requested_base ORDER BY count(*) DESC, error) = 1
)
SELECT requested_base, sum(tries)::BIGINT AS attempts, sum(failed)::BIGINT AS failures, count(*) AS requested_days,
       count(*) FILTER (tries > 1) AS retried_days, count(*) FILTER (tries = failed) AS lost_days, top_error
FROM days LEFT JOIN errors USING (requested_base)
GROUP BY ALL
