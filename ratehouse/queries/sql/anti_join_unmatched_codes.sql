SELECT currency_code FROM staged_quotes EXCEPT SELECT short_code FROM dim_currency
