WITH counts AS (
    SELECT 'dim_currency' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_currency
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_exchange_rate' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM fact_exchange_rate
),
filled AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled_rows)
SELECT table_name, column_name, ordinal_position::INT AS column_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       total_rows, filled_rows
FROM filled JOIN information_schema.columns USING (table_name, column_name)
