-- The staged currency records in the dimension's types, with the columns whose values do not fit.
converted AS (
    SELECT *,
           CASE WHEN regexp_full_match("precision", ' *[+-]?[0-9]+ *') THEN try_cast("precision" AS INT) END AS places,
           CASE WHEN regexp_full_match(subunit, ' *[+-]?[0-9]+ *') THEN try_cast(subunit AS INT) END AS minor_units,
           CASE WHEN regexp_full_match(lower(symbol_first), ' *(true|t|yes|y|1) *') THEN true
                WHEN regexp_full_match(lower(symbol_first), ' *(false|f|no|n|0) *') THEN false END AS flag
    FROM staged_currencies
),
coerced AS (
    SELECT record_id, id AS currency_id, name, short_code, code, places AS "precision", minor_units AS subunit, symbol,
           flag AS symbol_first, decimal_mark, NULL::VARCHAR AS thousands_separator,
           nullif(concat_ws(',',
               CASE WHEN converted."precision" IS NOT NULL AND places IS NULL THEN 'precision' END,
               CASE WHEN converted.subunit IS NOT NULL AND minor_units IS NULL THEN 'subunit' END,
               CASE WHEN converted.symbol_first IS NOT NULL AND flag IS NULL THEN 'symbol_first' END), '') AS bad_columns
    FROM converted
)
