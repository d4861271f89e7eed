WITH
-- include points,
around AS (
    SELECT *, list(rate) OVER (
        PARTITION BY base_currency, currency_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING
    ) AS rates
    FROM points QUALIFY len(rates) = 6
),
jumps AS (SELECT *, round(log10(rates[3] / rate))::INT AS zeros, rates[3] AS previous_rate FROM around),
falls AS (
    SELECT *, log10(lag(rate) OVER (PARTITION BY base_currency, currency_id ORDER BY date) / rate) AS fall FROM points
)
SELECT base_currency, currency_id, date, zeros, previous_rate, rate
FROM jumps
WHERE zeros <> 0
  AND list_max(flatten([[abs(log10(a / b) - zeros) FOR b IN rates[4:]] FOR a IN rates[:3]])) <= 0.1
QUALIFY row_number() OVER (PARTITION BY base_currency, currency_id, zeros ORDER BY date DESC) <= (
    SELECT count_if(abs(fall - zeros) <= 0.1) - count_if(abs(fall + zeros) <= 0.1)
    FROM falls WHERE falls.base_currency = jumps.base_currency AND falls.currency_id = jumps.currency_id
)
