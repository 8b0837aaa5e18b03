-- One row per delivered record, with its text by column name.
-- uses: delivered_cells
SELECT file_name, table_name, exported_on, file_line, bool_and(is_readable AND is_valid) AS is_loaded,
       count(*) - count(text) AS null_cells, count(*) FILTER (is_defaulted) AS defaulted_cells,
       map(list(name), list(text)) AS cell
FROM delivered_cells
GROUP BY ALL
