SELECT date_day, md5(date_day::VARCHAR) AS date_key, year(date_day) AS year_number,
       quarter(date_day) AS quarter_number, month(date_day) AS month_number,
       strftime(date_day, '%B') AS month_name, day(date_day) AS day_of_month,
       isodow(date_day) % 7 AS day_of_week, strftime(date_day, '%A') AS day_name,
       strftime(date_day, '%V')::INT AS week_of_year, isodow(date_day) > 5 AS is_weekend,
       strftime(date_day, '%Y%m%d')::INT AS conformed_date_key,
       strftime(date_day, '%W')::INT AS conformed_week
FROM (SELECT DATE '2026-03-01' + n::INT AS date_day FROM range(214) AS days(n))
