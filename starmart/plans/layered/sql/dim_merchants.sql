-- uses: stg_merchants
SELECT md5(merchant_id) AS merchant_sk, *, joined_on AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM stg_merchants
