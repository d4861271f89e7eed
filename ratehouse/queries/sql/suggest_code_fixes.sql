WITH unmatched AS (
    SELECT currency_code, count(*) AS quotes
    FROM (SELECT DISTINCT * FROM staged_quotes) ANTI JOIN dim_currency ON short_code = currency_code
    GROUP BY ALL
),
spellings AS (
    SELECT code, upper(array_to_string([
        CASE WHEN regexp_matches(letter, '[０-９Ａ-Ｚａ-ｚ]') THEN chr(ord(letter) - ord('Ａ') + ord('A')) ELSE letter END
        FOR letter IN regexp_extract_all(code, '[^\s\p{Z}]')
    ], '')) AS plain
    FROM (SELECT currency_code AS code FROM unmatched UNION SELECT short_code FROM dim_currency)
)
SELECT currency_code, quotes, short_code, currency_id
FROM unmatched
JOIN spellings given ON given.code = currency_code
JOIN spellings meant USING (plain)
JOIN dim_currency ON short_code = meant.code
QUALIFY count(*) OVER (PARTITION BY currency_code) = 1
