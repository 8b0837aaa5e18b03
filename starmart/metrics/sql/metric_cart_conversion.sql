-- uses: v_cart
SELECT dominant_merchant_id, user_acquisition_channel AS acquisition_channel, count(*) AS carts,
       count(order_id) AS converted_carts, avg(is_converted) AS cart_conversion_rate,
       sum(abandoned_value) AS abandoned_value
FROM v_cart
GROUP BY ALL
