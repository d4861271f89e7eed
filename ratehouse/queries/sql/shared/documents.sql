-- Each distinct response with its document's fields, and the entries of the documents that can be unpacked.
objects AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NULL AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM snapshot_responses
),
fields AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.base') = 'VARCHAR' THEN doc ->> '$.base' END AS base_currency,
           doc ->> '$.date' AS date_text,
           CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END AS stated_timestamp,
           CASE WHEN json_type(doc, '$.rates') = 'OBJECT' THEN json_keys(doc, '$.rates') END AS codes,
           json_extract_string(doc, '$.rates.*') AS texts
    FROM objects
),
documents AS (
    SELECT *,
           CASE WHEN coalesce(date_text, '') = '' THEN requested_date
                WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN try_cast(date_text AS DATE) END AS date,
           CASE WHEN stated_timestamp <> 0 THEN stated_timestamp ELSE 1010491200 END AS timestamp,
           CASE WHEN error IS NOT NULL OR body IS NULL THEN 'fetch_failed'
                WHEN doc IS NULL THEN 'malformed_json'
                WHEN coalesce(len(codes), 0) = 0 THEN 'no_rates'
                WHEN date IS NULL THEN 'bad_date' END AS fault
    FROM fields
),
entries AS (
    SELECT response_id, currency_code, text,
           CAST(row_number() OVER (PARTITION BY response_id ORDER BY first_place) - 1 AS INT) AS pos,
           CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN text::DOUBLE END AS rate
    FROM (
        SELECT response_id, currency_code, min(place) AS first_place, last(text ORDER BY place) AS text
        FROM (
            SELECT response_id, unnest(codes) AS currency_code, unnest(texts) AS text,
                   generate_subscripts(codes, 1) AS place
            FROM documents WHERE fault IS NULL
        )
        GROUP BY ALL
    )
)
