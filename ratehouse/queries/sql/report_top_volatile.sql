WITH
-- include ranges
SELECT base_currency,
       row_number() OVER (
           PARTITION BY base_currency ORDER BY rate_variance DESC NULLS LAST, currency_code NULLS LAST
       )::INT
           AS place,
       currency_code, rate_variance
FROM ranges
QUALIFY place <= 5
ORDER BY base_currency, place
