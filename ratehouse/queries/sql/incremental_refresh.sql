WITH known AS (FROM dim_currency),
-- include judged_documents,
-- include stored_days,
due AS (
    SELECT *, (requested_date, response_id) AS precedence
    FROM judged LEFT JOIN marks USING (requested_base)
    WHERE requested_date > coalesce(high_water_mark, DATE '1995-12-31') AND requested_date <= DATE '2002-01-07'
),
-- include facts_from_documents
SELECT * FROM new_facts
