-- include points,
edges AS (
    SELECT date, base_currency AS source, short_code AS target, rate
    FROM points JOIN dim_currency USING (currency_id)
    WHERE short_code IS NOT NULL
)
