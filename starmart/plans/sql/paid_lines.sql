-- uses: distinct_lines, dim_dates
SELECT l.*, d.date_day IS NOT NULL AS in_calendar, coalesce(d.date_day, DATE '1900-01-01') AS activity_date
FROM distinct_lines l
LEFT JOIN dim_dates d ON d.date_day = l.order_date
WHERE l.is_paid
