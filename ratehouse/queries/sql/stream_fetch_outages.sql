WITH failed AS (
    SELECT *,
           fetched_at > lag(fetched_at) OVER (
               PARTITION BY requested_base ORDER BY fetched_at
           ) + INTERVAL 15 MINUTES AS is_apart
    FROM (SELECT DISTINCT * FROM snapshot_responses WHERE error IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY requested_base ORDER BY fetched_at) AS outage FROM failed
)
SELECT requested_base, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       min(requested_date) AS first_date, max(requested_date) AS last_date
FROM numbered GROUP BY requested_base, outage
