SELECT base_currency, currency_code, date, timestamp, rate
FROM staged_quotes
WHERE base_currency IS NOT NULL AND isfinite(rate) AND rate > 0
QUALIFY row_number() OVER (
    PARTITION BY base_currency, currency_code ORDER BY date DESC, timestamp DESC, batch_id DESC, pos DESC
) = 1
