-- uses: int_order_lines_enriched, stg_merchants
SELECT ordered_at::DATE AS activity_date, merchant_id, merchant_name, merchant_category, merchant_tier,
       count(DISTINCT order_id) AS orders, sum(units)::BIGINT AS units, sum(gross_amount) AS gross_revenue,
       sum(discount_amount) AS discounts, sum(net_amount) AS net_revenue, sum(commission_amount) AS commission,
       sum(margin_amount) AS margin, sum(net_amount) AS aov_numerator, count(DISTINCT order_id) AS aov_denominator
FROM int_order_lines_enriched
JOIN stg_merchants USING (merchant_id)
WHERE is_settled AND ordered_at::DATE BETWEEN '2026-03-01' AND '2026-09-30'
GROUP BY ALL
