WITH known AS (FROM dim_currency),
-- include judged_documents,
-- include stored_days,
due AS (
    SELECT *, (requested_date, response_id) AS precedence
    FROM judged ANTI JOIN stored_days s ON s.base_currency = requested_base AND s.date = requested_date
    WHERE requested_date BETWEEN DATE '1996-01-01' AND DATE '2002-01-07'
),
-- include facts_from_documents
SELECT * FROM new_facts
