WITH wanted AS (
    SELECT requested_base,
           unnest(generate_series(DATE '2001-12-01', DATE '2002-01-07', INTERVAL 1 DAY))::DATE AS requested_date
    FROM (SELECT DISTINCT requested_base FROM snapshot_responses)
),
successes AS (
    SELECT requested_base, requested_date, arg_min(body, response_id) AS body
    FROM snapshot_responses WHERE error IS NULL AND body IS NOT NULL GROUP BY ALL
),
failures AS (
    SELECT requested_base, requested_date, arg_max(error, response_id) AS last_error
    FROM snapshot_responses WHERE error IS NOT NULL GROUP BY ALL
)
SELECT requested_base, requested_date, body, CASE WHEN body IS NULL THEN coalesce(last_error, 'missing') END AS error
FROM wanted
LEFT JOIN successes USING (requested_base, requested_date)
LEFT JOIN failures USING (requested_base, requested_date)
