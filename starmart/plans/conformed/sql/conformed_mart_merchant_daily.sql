-- uses: v_sales_line
SELECT order_date AS activity_date, date_key, merchant_id, merchant_name, merchant_category, merchant_tier,
       count(DISTINCT order_id) AS orders, sum(units)::BIGINT AS units, sum(gross_revenue) AS gross_revenue,
       sum(discount) AS discounts, sum(net_revenue) AS net_revenue, sum(commission) AS commission,
       sum(margin) AS margin, sum(net_revenue) AS aov_numerator, count(DISTINCT order_id) AS aov_denominator
FROM v_sales_line
JOIN conformed_days ON date_day = order_date
WHERE is_paid = 1
GROUP BY ALL
