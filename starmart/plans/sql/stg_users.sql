SELECT user_id, email, signup_ts AS signed_up_at, country AS user_country,
       coalesce(city, 'unknown') AS user_city,
       coalesce(acquisition_channel, 'unknown') AS acquisition_channel,
       is_guest <> 0 AS is_guest
FROM raw_users
