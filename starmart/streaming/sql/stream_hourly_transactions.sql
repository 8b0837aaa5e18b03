-- uses: distinct_attempts
SELECT attempted_at::DATE AS activity_date, hour(attempted_at) AS hour_24, count(*) AS attempts,
       sum(is_approved)::BIGINT AS approvals, sum(is_declined)::BIGINT AS declines,
       sum(approved_amount) AS approved_amount, sum(declined_amount) AS declined_amount,
       count(DISTINCT order_id) AS orders_touched
FROM distinct_attempts
GROUP BY ALL
