-- uses: snapshot_merchants, mart_merchant_daily
WITH moves AS (
    SELECT later.valid_from AS moved_on, coalesce(earlier.merchant_tier, 'unknown') AS from_tier,
           coalesce(later.merchant_tier, 'unknown') AS to_tier, later.is_current,
           (SELECT sum(net_revenue) FROM mart_merchant_daily m
            WHERE m.merchant_id = later.merchant_id
              AND activity_date BETWEEN later.valid_from - 14 AND later.valid_from - 1) AS revenue_before,
           (SELECT sum(net_revenue) FROM mart_merchant_daily m
            WHERE m.merchant_id = later.merchant_id
              AND activity_date BETWEEN later.valid_from AND later.valid_from + 13) AS revenue_after
    FROM snapshot_merchants later
    JOIN snapshot_merchants earlier ON earlier.merchant_id = later.merchant_id AND earlier.valid_to = later.valid_from
)
SELECT moved_on, from_tier, to_tier, count(*) AS merchants, count(*) FILTER (is_current) AS still_current,
       coalesce(sum(revenue_before), 0) AS revenue_before, coalesce(sum(revenue_after), 0) AS revenue_after
FROM moves
WHERE from_tier != to_tier
GROUP BY ALL
