WITH marked AS (
    SELECT *, (merchant_name, tier, commission_pct) IS DISTINCT FROM
              lag((merchant_name, tier, commission_pct)) OVER (PARTITION BY merchant_id ORDER BY extracted_on) AS opens
    FROM (SELECT DISTINCT * FROM merchant_extracts)
), last_rows AS (
    SELECT *
    FROM (SELECT *, max(extracted_on) FILTER (opens) OVER (PARTITION BY merchant_id ORDER BY extracted_on) AS valid_from
          FROM marked)
    QUALIFY extracted_on = max(extracted_on) OVER (PARTITION BY merchant_id, valid_from)
)
SELECT merchant_id, valid_from, lead(valid_from, 1, DATE '9999-12-31') OVER versions AS valid_to,
       lead(valid_from) OVER versions IS NULL AS is_current, merchant_name, category AS merchant_category,
       country AS merchant_country, tier AS merchant_tier, commission_pct, joined_date AS joined_on
FROM last_rows
WINDOW versions AS (PARTITION BY merchant_id ORDER BY valid_from)
