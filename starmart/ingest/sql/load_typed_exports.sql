-- uses: delivered_records
SELECT file_name, table_name, count(*) FILTER (is_loaded) AS loaded_rows,
       count(*) FILTER (NOT is_loaded) AS rejected_rows,
       coalesce(sum(null_cells) FILTER (is_loaded), 0)::BIGINT AS null_cells,
       coalesce(sum(defaulted_cells) FILTER (is_loaded), 0)::BIGINT AS defaulted_cells,
       coalesce(sum(try_cast(coalesce(cell['list_price'], cell['unit_price'], cell['amount']) AS DECIMAL(18,2)))
                FILTER (is_loaded), 0) AS money_total
FROM (SELECT DISTINCT file_name, table_name FROM export_lines)
LEFT JOIN delivered_records USING (file_name, table_name)
GROUP BY file_name, table_name
