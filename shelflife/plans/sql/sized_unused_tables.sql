-- The unused tables with their exact sizes.
-- uses: unused_tables_report
SELECT report.*, size_bytes
FROM unused_tables_report AS report JOIN warehouse_tables USING (project_id, dataset_id, table_id)
