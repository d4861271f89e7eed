SELECT * FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY date),
       date, year(date)::INT, month(date)::INT, day(date)::INT
FROM (SELECT date FROM staged_quotes EXCEPT SELECT date FROM dim_date)
