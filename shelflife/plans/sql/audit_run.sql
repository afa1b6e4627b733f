-- uses: total_logs_report, unused_tables_report, used_columns_report, unused_columns_report
SELECT 'unused_tables' AS report, count(*) AS row_count, min(last_modified_date) AS first_date,
       max(last_modified_date) AS last_date, coalesce(sum(annual_cost), 0) AS annual_cost
FROM unused_tables_report
UNION ALL
SELECT 'total_logs', count(*), min(last_run_date), max(last_run_date), NULL
FROM total_logs_report
UNION ALL
SELECT 'used_columns', count(*), min(last_run_date), max(last_run_date), NULL
FROM used_columns_report
UNION ALL
SELECT 'unused_columns', count(*), min(last_run_date), max(last_run_date), NULL
FROM unused_columns_report
