SELECT currency_code, count(*) AS quotes, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM staged_quotes) ANTI JOIN dim_currency ON short_code = currency_code
GROUP BY ALL
