-- uses: int_order_lines_enriched
WITH source AS (
    SELECT order_id, coalesce(sum(quantity * unit_price - discount_amt), 0) AS landed FROM raw_order_items GROUP BY ALL
), fact AS (
    SELECT order_id, sum(net_amount) AS built FROM int_order_lines_enriched GROUP BY ALL
)
SELECT coalesce(sum(built), 0) AS fact_amount, coalesce(sum(landed), 0) AS source_amount,
       fact_amount - source_amount AS difference,
       count(*) FILTER (abs(coalesce(built, 0) - landed) > 0.01) AS differing_orders, abs(difference) <= 0.01 AS passed
FROM source
LEFT JOIN fact USING (order_id)
