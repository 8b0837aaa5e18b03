-- uses: paid_lines
WITH lines AS (
    SELECT l.*, e.tier AS tier_then, e.commission_pct AS rate_then
    FROM paid_lines l
    LEFT JOIN merchant_extracts e ON e.merchant_id = l.merchant_id AND e.extracted_on <= l.order_date
    WHERE in_calendar
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY extracted_on DESC) = 1
)
SELECT date_trunc('month', order_date)::DATE AS sale_month, coalesce(tier_then, 'unknown') AS tier_at_sale,
       coalesce(tier, 'unknown') AS tier_today, count(DISTINCT order_id) AS orders, sum(net) AS net_revenue,
       coalesce(sum(round(net::DECIMAL(30,2) * rate_then, 2)), 0) AS commission_at_sale,
       coalesce(sum(round(net::DECIMAL(30,2) * commission_pct, 2)), 0) AS commission_today,
       commission_today - commission_at_sale AS misstated
FROM lines
LEFT JOIN raw_merchants USING (merchant_id)
GROUP BY sale_month, tier_at_sale, tier_today
