SELECT row_number() OVER (ORDER BY user_id) AS user_sk, user_id,
       coalesce(COLUMNS(['country', 'city', 'acquisition_channel']), 'unknown'), signup_ts::DATE AS signup_date,
       CASE WHEN signup_ts + INTERVAL 90 DAY > TIMESTAMP '2026-06-29' THEN 'new'
            WHEN signup_ts + INTERVAL 365 DAY > TIMESTAMP '2026-06-29' THEN '3-12m'
            ELSE '1y+' END AS tenure_bucket,
       is_guest
FROM raw_users
UNION ALL
SELECT -1, -1, 'unknown', 'unknown', 'unknown', NULL, 'unknown', 0
