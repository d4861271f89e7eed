-- The records of all readable catalogue pages, and those of the latest catalogue.
elements AS (
    SELECT response_id, fetch_date, unnest(items) AS item, CAST(generate_subscripts(items, 1) - 1 AS INT) AS pos
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.response[*]') END AS items
        FROM catalog_responses WHERE error IS NULL
    )
),
records AS (
    SELECT response_id, pos, fetch_date, item, unnest(json_transform(item, '{
        "id": "BIGINT", "name": "VARCHAR", "short_code": "VARCHAR", "code": "VARCHAR", "precision": "INTEGER",
        "subunit": "INTEGER", "symbol": "VARCHAR", "symbol_first": "BOOLEAN", "decimal_mark": "VARCHAR",
        "thousands_separator": "VARCHAR"}'))
    FROM elements WHERE json_type(item) = 'OBJECT'
),
latest_records AS (SELECT * FROM records WHERE fetch_date = (SELECT max(fetch_date) FROM catalog_responses)),
batch AS (SELECT DISTINCT id AS currency_id, * EXCLUDE (response_id, pos, fetch_date, item, id) FROM latest_records)
