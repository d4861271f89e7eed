WITH facts AS (FROM fact_exchange_rate)
SELECT * FROM (VALUES
    ('dim_currency', 'primary_key', 'currency_id',
        (SELECT count(*) FROM (SELECT 1 FROM dim_currency GROUP BY currency_id HAVING count(currency_id) <> 1))),
    ('dim_currency', 'unique', 'short_code',
        (SELECT count(*) FROM (SELECT 1 FROM dim_currency GROUP BY short_code HAVING count(short_code) > 1))),
    ('dim_date', 'primary_key', 'date_id',
        (SELECT count(*) FROM (SELECT 1 FROM dim_date GROUP BY date_id HAVING count(date_id) <> 1))),
    ('dim_date', 'unique', 'date',
        (SELECT count(*) FROM (SELECT 1 FROM dim_date GROUP BY date HAVING count(date) > 1))),
    ('dim_date', 'has_facts', 'date_id',
        (SELECT count(*) FROM dim_date ANTI JOIN facts USING (date_id))),
    ('dim_date', 'parts_agree', 'date',
        (SELECT count(*) FROM dim_date WHERE concat_ws('-', year, month, day) <> strftime(date, '%Y-%-m-%-d'))),
    ('fact_exchange_rate', 'primary_key', 'fact_id',
        (SELECT count(*) FROM (SELECT 1 FROM facts GROUP BY fact_id HAVING count(fact_id) <> 1))),
    ('fact_exchange_rate', 'not_null', 'date_id',
        (SELECT count(*) - count(date_id) FROM facts)),
    ('fact_exchange_rate', 'not_null', 'currency_id',
        (SELECT count(*) - count(currency_id) FROM facts)),
    ('fact_exchange_rate', 'foreign_key', 'date_id',
        (SELECT count(date_id) FROM facts ANTI JOIN dim_date USING (date_id))),
    ('fact_exchange_rate', 'foreign_key', 'currency_id',
        (SELECT count(currency_id) FROM facts ANTI JOIN dim_currency USING (currency_id))),
    ('fact_exchange_rate', 'one_per_day', 'fact_id',
        (SELECT count(*) FROM (
            SELECT 1 FROM facts GROUP BY base_currency, date_id, currency_id HAVING count(base_currency) > 1))),
    ('fact_exchange_rate', 'usable', 'rate',
        (SELECT count(*) - count(*) FILTER (isfinite(rate) AND rate > 0) FROM facts)),
    ('fact_exchange_rate', 'catalogued', 'base_currency',
        (SELECT count(DISTINCT [base_currency]) FROM facts ANTI JOIN dim_currency ON short_code = base_currency))
) counts (table_name, rule, column_name, findings)
WHERE findings > 0
