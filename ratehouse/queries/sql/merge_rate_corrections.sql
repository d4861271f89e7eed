WITH corrections AS (
    SELECT base_currency, date, date_id, currency_id, rate, timestamp
    FROM staged_quotes JOIN dim_date USING (date) JOIN dim_currency ON short_code = currency_code
    WHERE base_currency IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, date, currency_id ORDER BY timestamp DESC, batch_id DESC, pos DESC
    ) = 1
)
SELECT * FROM fact_exchange_rate ANTI JOIN corrections USING (base_currency, date_id, currency_id)
UNION ALL
SELECT fact_id, date_id, currency_id, c.rate, base_currency, c.timestamp
FROM fact_exchange_rate JOIN corrections c USING (base_currency, date_id, currency_id)
UNION ALL
SELECT (
    SELECT coalesce(max(fact_id), 0) FROM fact_exchange_rate
) + row_number() OVER (ORDER BY date, base_currency, currency_id),
       date_id, currency_id, rate, base_currency, timestamp
FROM corrections ANTI JOIN fact_exchange_rate USING (base_currency, date_id, currency_id)
