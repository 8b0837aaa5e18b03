-- uses: v_sales_line
SELECT grain, member, sum(net_revenue) AS net_revenue, sum(gross_revenue) AS gross_revenue,
       count(DISTINCT order_id) AS orders, sum(net_revenue)::DOUBLE / count(DISTINCT order_id) AS aov,
       sum(units)::BIGINT AS units, sum(margin) AS margin, sum(commission) AS commission
FROM (SELECT *, unnest(['total', 'merchant_tier', 'product_category', 'user_country']) AS grain,
             unnest(['all', merchant_tier, product_category, user_country]) AS member
      FROM v_sales_line
      WHERE is_paid = 1)
GROUP BY grain, member
