WITH weekly AS (
    SELECT DISTINCT order_id, user_id, coalesce(acquisition_channel, 'unknown') AS acquisition_channel,
           date_trunc('week', order_ts)::DATE AS week
    FROM raw_orders
    JOIN raw_users USING (user_id)
    WHERE status IN ('paid', 'refunded') AND is_guest = 0 AND order_ts::DATE BETWEEN '2026-03-01' AND '2026-09-30'
), placed AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weekly
), sizes AS (
    SELECT cohort_week, acquisition_channel, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_week, acquisition_channel, (week - cohort_week) // 7 AS week_no, count(*) AS orders,
       count(DISTINCT user_id) AS active_shoppers, cohort_size, active_shoppers / cohort_size AS return_rate
FROM placed
JOIN sizes USING (cohort_week, acquisition_channel)
GROUP BY cohort_week, acquisition_channel, week_no, cohort_size
