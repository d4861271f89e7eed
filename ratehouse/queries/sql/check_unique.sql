WITH
-- include staged_tables,
held AS (
    SELECT 'dim_currency' AS table_name, 'short_code' AS column_name, short_code AS repeated_value FROM currencies
    UNION ALL SELECT 'dim_date', 'date', date::VARCHAR FROM dates
)
SELECT *, count(*) AS occurrences FROM held WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
