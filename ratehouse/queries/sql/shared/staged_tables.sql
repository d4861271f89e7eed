-- The keys and unique columns once the staged rows are written.
currencies AS (
    SELECT id AS currency_id, short_code FROM staged_currencies
    UNION ALL
    SELECT currency_id, short_code FROM dim_currency ANTI JOIN staged_currencies ON id = currency_id
),
dates AS (SELECT date_id, date FROM dim_date UNION ALL SELECT date_id, date FROM staged_dates)
