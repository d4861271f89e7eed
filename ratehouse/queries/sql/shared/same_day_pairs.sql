pairs AS (
    SELECT date_id, base_currency, a.fact_id AS fact_id_1, a.rate AS rate_1, b.fact_id AS fact_id_2, b.rate AS rate_2
    FROM fact_exchange_rate a JOIN fact_exchange_rate b USING (date_id, base_currency)
    WHERE a.currency_id IN (SELECT currency_id FROM dim_currency WHERE short_code = 'EUR')
      AND b.currency_id IN (SELECT currency_id FROM dim_currency WHERE short_code = 'GBP')
)
