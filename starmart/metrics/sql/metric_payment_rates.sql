-- uses: v_payment_attempt
SELECT attempt_date, payment_method_family AS method_family, user_country, count(*) AS attempts,
       avg(is_declined) AS decline_rate, avg(is_approved) AS approval_rate,
       sum(attempt_amount * (is_approved + is_refund)) AS settled_amount, count(*) < 30 AS is_small_sample
FROM v_payment_attempt
GROUP BY ALL
