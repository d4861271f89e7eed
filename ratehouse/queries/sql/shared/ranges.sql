ranges AS (
    SELECT base_currency, short_code AS currency_code, max(rate) - min(rate) AS rate_variance
    FROM fact_exchange_rate JOIN dim_currency USING (currency_id)
    WHERE base_currency IS NOT NULL
    GROUP BY ALL
)
