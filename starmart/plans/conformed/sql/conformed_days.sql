-- uses: dim_dates
SELECT conformed_date_key AS date_key, date_day, year_number, month_name, day_name, is_weekend::INT AS is_weekend
FROM dim_dates
UNION ALL
SELECT -1, DATE '1900-01-01', 1900, 'unknown', 'unknown', 0
