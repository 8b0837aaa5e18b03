-- uses: fct_transactions, dim_time_of_day
SELECT row_number() OVER (ORDER BY count(*) DESC, time_key) AS peak_rank, hour_label, daypart,
       count(*) AS attempts, sum(is_approved)::BIGINT AS approvals
FROM fct_transactions
JOIN dim_time_of_day USING (time_key)
WHERE date_key <> '-1'
GROUP BY time_key, hour_label, daypart
QUALIFY peak_rank <= 6
