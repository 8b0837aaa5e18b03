-- uses: paid_lines, snapshot_merchants
SELECT order_id, line_no, l.merchant_id, valid_from AS version_from, merchant_tier AS tier_at_sale,
       commission_pct AS rate_at_sale, net AS net_amount,
       round(net::DECIMAL(30,2) * commission_pct, 2) AS commission_at_sale
FROM paid_lines l
LEFT JOIN snapshot_merchants v ON v.merchant_id = l.merchant_id AND v.valid_from <= l.order_date
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY valid_from DESC) = 1
