WITH
-- include points,
changes AS (SELECT *, rate / previous_rate - 1 AS relative_change FROM returns)
SELECT base_currency, date,
       row_number() OVER (
           PARTITION BY base_currency, date ORDER BY abs(relative_change) DESC, currency_id
       )::INT AS place,
       currency_id, relative_change
FROM changes QUALIFY place <= 5
