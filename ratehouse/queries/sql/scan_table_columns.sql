SELECT currency_id, short_code FROM dim_currency
