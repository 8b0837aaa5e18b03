WITH marked AS (
    SELECT *, (list_price, status) IS DISTINCT FROM
              lag((list_price, status)) OVER (PARTITION BY product_id ORDER BY extracted_on) AS opens
    FROM (SELECT DISTINCT * FROM product_extracts)
), versions AS (
    SELECT product_id, version_no, min(extracted_on) AS valid_from, list_price, status,
           last(merchant_id ORDER BY extracted_on) AS merchant_id, last(unit_cost ORDER BY extracted_on) AS unit_cost
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY extracted_on) AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT v.product_id, v.version_no, v.valid_from, coalesce(later.valid_from - 1, DATE '9999-12-31') AS valid_to,
       (later.product_id IS NULL)::INT AS is_current, v.list_price, v.status, v.merchant_id, v.unit_cost
FROM versions v
LEFT JOIN versions later ON later.product_id = v.product_id AND later.version_no = v.version_no + 1
