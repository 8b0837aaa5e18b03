-- uses: v_payment_attempt
SELECT attempt_date AS activity_date, payment_method, payment_method_label AS method_label,
       payment_method_family AS method_family, count(*) AS attempts, sum(is_approved)::BIGINT AS approvals,
       sum(is_declined)::BIGINT AS declines, sum(is_refund)::BIGINT AS refunds,
       sum(approved_amount) AS approved_amount, sum(declined_amount) AS declined_amount,
       first(if(times > 0, decline_reason, 'none') ORDER BY times DESC, decline_reason) AS top_decline_reason
FROM (SELECT *, sum(is_declined) OVER (PARTITION BY attempt_date, payment_method, decline_reason) AS times
      FROM v_payment_attempt)
GROUP BY ALL
