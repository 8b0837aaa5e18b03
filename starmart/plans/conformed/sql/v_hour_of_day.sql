-- uses: v_payment_attempt
SELECT attempt_hour AS hour_24, attempt_hour_label AS hour_label, attempt_daypart AS daypart, is_weekend,
       count(*) AS attempts, sum(is_approved)::BIGINT AS approvals, sum(is_declined)::BIGINT AS declines,
       sum(approved_amount) AS approved_amount
FROM v_payment_attempt
GROUP BY ALL
