-- uses: check_sources, check_staging, check_dimensions, check_facts_and_marts
-- uses: check_source_reconciliation, check_unknown_member_share, check_mart_agreement, check_no_fan_out
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (SELECT table_name, column_name, check_type, 'generic' AS kind, failing_rows
      FROM (FROM check_sources UNION ALL FROM check_staging
            UNION ALL FROM check_dimensions UNION ALL FROM check_facts_and_marts)
      UNION ALL
      SELECT 'fct_order_items', '', check_type, 'singular', failing_rows
      FROM (SELECT 'source_reconciliation', count(*) FROM check_source_reconciliation WHERE NOT passed
            UNION ALL SELECT 'unknown_member_share', count(*) FROM check_unknown_member_share WHERE NOT passed
            UNION ALL SELECT 'mart_agreement', count(*) FROM check_mart_agreement WHERE NOT passed
            UNION ALL SELECT 'no_fan_out', count(*) FROM check_no_fan_out
                      WHERE payments_grain = 'per_order' AND NOT passed
            UNION ALL SELECT 'measure_identity', count(*) FROM fct_order_items
                      WHERE abs(net_amount + discount_amount - gross_amount) > 0.01
           ) AS assertions(check_type, failing_rows))
