-- uses: delivered_records
WITH stored AS (
    SELECT txn_id, amount, landed_on FROM raw_transactions
    UNION ALL
    SELECT try_cast(cell['txn_id'] AS BIGINT), try_cast(cell['amount'] AS DECIMAL(18,2)), exported_on
    FROM delivered_records
    WHERE table_name = 'raw_transactions' AND is_loaded
), marked AS (
    SELECT *, EXISTS (FROM stored earlier WHERE earlier.txn_id = s.txn_id AND earlier.landed_on < s.landed_on) AS resent
    FROM stored s
)
SELECT landed_on, count(*) AS row_count, count(DISTINCT txn_id) AS distinct_txns,
       count(*) FILTER (resent) AS resent_rows, coalesce(sum(amount), 0) AS amount_total
FROM marked
GROUP BY landed_on
