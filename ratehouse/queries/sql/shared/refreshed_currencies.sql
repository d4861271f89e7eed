-- The currency dimension after the latest catalogue was stored or refused.
-- include records,
outcome AS (FROM batch UNION ALL FROM dim_currency ANTI JOIN batch USING (currency_id)),
checked AS (
    SELECT count(*) = count(DISTINCT currency_id) AND count(short_code) = count(DISTINCT short_code) AS is_sound
    FROM outcome
),
refreshed AS (
    SELECT * FROM outcome WHERE (SELECT is_sound FROM checked)
    UNION ALL
    SELECT * FROM dim_currency WHERE NOT (SELECT is_sound FROM checked)
)
