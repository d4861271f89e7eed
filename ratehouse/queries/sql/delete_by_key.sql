SELECT * FROM dim_currency ANTI JOIN staged_currencies ON id = currency_id
