-- uses: conformed_sales, conformed_days, dim_time_of_day
SELECT date_day AS order_date, year_number AS order_year, month_name AS order_month_name,
       day_name AS order_day_name, is_weekend, hour_24 AS order_hour, hour_label AS order_hour_label,
       daypart AS order_daypart, m.merchant_id, m.merchant_name, m.category AS merchant_category,
       m.tier AS merchant_tier, product_id, product_name, p.category AS product_category,
       price_tier AS product_price_tier, status AS product_status, user_id, u.country AS user_country,
       city AS user_city, acquisition_channel AS user_acquisition_channel, tenure_bucket AS user_tenure_bucket,
       order_id, line_no, quantity AS units, gross_amount AS gross_revenue, discount_amount AS discount,
       net_amount AS net_revenue, commission_amount AS commission, margin_amount AS margin, is_paid
FROM conformed_sales
JOIN conformed_days USING (date_key)
JOIN dim_time_of_day USING (time_key)
JOIN conformed_dim_merchant m USING (merchant_sk)
JOIN conformed_dim_product p USING (product_sk)
JOIN conformed_dim_user u USING (user_sk)
