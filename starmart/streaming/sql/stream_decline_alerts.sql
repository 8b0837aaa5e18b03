-- uses: distinct_attempts
SELECT period_start, period_start + INTERVAL 24 HOUR AS period_end,
       coalesce(payment_method, 'unknown') AS payment_method, count(*) AS attempts,
       sum(is_declined)::BIGINT AS declines, avg(is_declined) AS decline_rate,
       count(*) >= 30 AND 4 * sum(is_declined) >= count(*) AS is_alert
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, attempted_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
      FROM distinct_attempts)
GROUP BY 1, 2, 3
