SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS time_id, CAST(d AS DATE) AS cal_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2022-12-31', INTERVAL 1 DAY) AS days(d)
