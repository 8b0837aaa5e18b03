SELECT row_number() OVER (ORDER BY merchant_id) AS merchant_sk,
       * REPLACE (coalesce(tier, 'unknown') AS tier, coalesce(commission_pct, 0) AS commission_pct),
       joined_date AS valid_from, DATE '9999-12-31' AS valid_to, 1 AS is_current
FROM raw_merchants
UNION ALL
SELECT -1, 'UNK', 'unknown', 'unknown', 'unknown', 'unknown', 0, NULL, DATE '1900-01-01', DATE '9999-12-31', 1
