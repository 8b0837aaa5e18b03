-- uses: mart_funnel_daily
WITH totals AS (
    SELECT period, coalesce(sum(carts_created), 0)::BIGINT AS carts,
           coalesce(sum(paid_orders), 0)::BIGINT AS paid_orders, coalesce(sum(net_revenue), 0) AS net_revenue
    FROM (VALUES ('prior', DATE '2026-06-02', DATE '2026-06-15'),
                 ('recent', DATE '2026-06-16', DATE '2026-09-30')) AS periods(period, starts, ends)
    LEFT JOIN mart_funnel_daily ON activity_date BETWEEN starts AND ends
    GROUP BY period
)
SELECT *, paid_orders / nullif(carts, 0) AS conversion, net_revenue::DOUBLE / nullif(paid_orders, 0) AS aov
FROM totals
