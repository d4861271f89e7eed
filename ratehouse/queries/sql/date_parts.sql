SELECT batch_id, pos, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day FROM staged_quotes
