-- uses: fct_transactions, dim_dates, dim_time_of_day
SELECT date_day AS activity_date, day_name, is_weekend, hour_24, hour_label, daypart, count(*) AS attempts,
       sum(is_approved)::BIGINT AS approvals, sum(is_declined)::BIGINT AS declines,
       sum(approved_amount) AS approved_amount, sum(declined_amount) AS declined_amount,
       count(DISTINCT order_id) AS orders_touched
FROM fct_transactions
JOIN dim_dates USING (date_key)
JOIN dim_time_of_day USING (time_key)
GROUP BY ALL
