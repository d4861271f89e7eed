WITH
-- include points,
euro AS (FROM returns JOIN dim_currency USING (currency_id) WHERE short_code = 'EUR')
SELECT base_currency, r.currency_id, count(*) AS shared_days,
       CASE WHEN min(r.move) < max(r.move) AND min(euro.move) < max(euro.move)
            THEN corr(r.move, euro.move) END AS correlation,
       CASE WHEN min(euro.move) < max(euro.move) THEN regr_slope(r.move, euro.move) END AS beta
FROM returns r JOIN euro USING (base_currency, date)
WHERE r.currency_id <> euro.currency_id
GROUP BY base_currency, r.currency_id HAVING count(*) >= 20
