-- uses: v_payment_attempt
WITH attempts AS (
    SELECT *, if(attempt_date = '2026-06-10', 'incident', 'other') AS period,
           sum(is_declined) OVER (PARTITION BY period, payment_method, decline_reason) AS times
    FROM v_payment_attempt
)
SELECT payment_method, period, count(*) AS attempts, sum(is_declined)::BIGINT AS declines,
       sum(declined_amount) AS declined_amount, avg(is_declined) AS decline_rate, count(*) < 30 AS is_small_sample,
       first(if(times > 0, decline_reason, 'none') ORDER BY times DESC, decline_reason) AS top_decline_reason
FROM attempts
GROUP BY payment_method, period
