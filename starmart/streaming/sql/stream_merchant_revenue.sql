-- uses: paid_lines
SELECT coalesce(m.merchant_id, 'UNK') AS merchant_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(net) AS net_revenue, coalesce(sum(round(net::DECIMAL(30,2) * commission_pct, 2)), 0) AS commission,
       coalesce(sum(net) FILTER (order_ts >= '2026-06-16'), 0) AS recent_revenue, max(order_ts) AS last_sale_at
FROM paid_lines l
LEFT JOIN raw_merchants m ON m.merchant_id = l.merchant_id
GROUP BY ALL
