-- uses: paid_lines
SELECT activity_date, merchant_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(net) AS net_revenue,
       max(CASE WHEN landed_on < '2026-06-02' THEN 1
                WHEN landed_on <= '2026-06-15' THEN 2
                WHEN landed_on <= '2026-06-29' THEN 3
                ELSE 4 END) AS last_batch
FROM paid_lines
GROUP BY activity_date, merchant_id
