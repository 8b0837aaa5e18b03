-- uses: v_payment_attempt
WITH hours AS (
    SELECT day_type, attempt_hour, count(*) AS attempts
    FROM (SELECT attempt_hour, unnest(['all', if(is_weekend = 1, 'weekend', 'weekday')]) AS day_type
          FROM v_payment_attempt)
    GROUP BY ALL
)
SELECT day_type, first(attempt_hour ORDER BY attempts DESC, attempt_hour) AS peak_hour,
       max(attempts) AS peak_attempts, sum(attempts)::BIGINT AS total_attempts
FROM hours
GROUP BY day_type
