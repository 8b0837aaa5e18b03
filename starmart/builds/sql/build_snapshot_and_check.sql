-- uses: load_row_counts, build_layered_warehouse, run_check_suite
WITH extracts AS (
    SELECT merchant_id, extracted_on, (merchant_name, tier, commission_pct) AS tracked
    FROM merchant_extracts
    WHERE extracted_on < '2026-06-29'
    UNION
    SELECT merchant_id, DATE '2026-06-29', (merchant_name, tier, commission_pct) FROM raw_merchants
), versions AS (
    SELECT extracted_on = '2026-06-29' AS is_new, row_number() OVER in_order > 1 AS closes_one
    FROM extracts
    WINDOW in_order AS (PARTITION BY merchant_id ORDER BY extracted_on)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER in_order
)
SELECT 'snapshot' AS step_type, 'merchants_snapshot' AS step_name, count(*) AS row_count, 'success' AS status,
       count(*) FILTER (is_new) AS versions_opened, count(*) FILTER (is_new AND closes_one) AS versions_closed
FROM versions
UNION ALL SELECT 'view', replace(table_name, 'raw_', 'stg_'), row_count, 'success', NULL, NULL FROM load_row_counts
UNION ALL SELECT 'table', table_name, row_count, 'success', NULL, NULL FROM build_layered_warehouse
UNION ALL SELECT 'check', concat_ws('|', table_name, column_name, check_type), failing_rows, status, NULL, NULL
FROM run_check_suite
