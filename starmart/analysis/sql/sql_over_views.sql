-- uses: int_order_lines_enriched, dim_products, stg_users
SELECT month(ordered_at) AS month_number, product_category, price_tier, acquisition_channel,
       count(*) AS line_count, count(DISTINCT order_id) AS orders, sum(net_amount) AS net_revenue
FROM int_order_lines_enriched
JOIN dim_products USING (product_id)
JOIN stg_users USING (user_id)
WHERE is_settled AND ordered_at::DATE BETWEEN '2026-03-01' AND '2026-09-30'
GROUP BY ALL
