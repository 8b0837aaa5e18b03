-- uses: mart_merchant_daily
SELECT *, mart_amount - fact_amount AS difference, abs(difference) <= 0.01 AS passed
FROM (SELECT (SELECT coalesce(sum(net_revenue), 0) FROM mart_merchant_daily) AS mart_amount,
             (SELECT coalesce(sum(net_amount), 0) FROM int_order_lines_enriched WHERE is_settled) AS fact_amount)
