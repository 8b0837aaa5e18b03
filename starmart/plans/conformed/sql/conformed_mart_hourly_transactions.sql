-- uses: v_payment_attempt
SELECT attempt_date AS activity_date, attempt_day_name AS day_name, is_weekend, attempt_hour AS hour_24,
       attempt_hour_label AS hour_label, attempt_daypart AS daypart, count(*) AS attempts,
       sum(is_approved)::BIGINT AS approvals, sum(is_declined)::BIGINT AS declines,
       sum(approved_amount) AS approved_amount, sum(declined_amount) AS declined_amount,
       count(DISTINCT order_id) AS orders_touched
FROM v_payment_attempt
GROUP BY ALL
