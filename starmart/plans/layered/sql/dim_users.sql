-- uses: stg_users
SELECT md5(user_id::VARCHAR) AS user_sk, user_id, user_country, user_city, acquisition_channel,
       signed_up_at::DATE AS signed_up_on,
       CASE WHEN signed_up_on + 90 > DATE '2026-06-29' THEN 'new'
            WHEN signed_up_on + 365 > DATE '2026-06-29' THEN '3-12m'
            ELSE '1y+' END AS tenure_bucket,
       is_guest
FROM stg_users
