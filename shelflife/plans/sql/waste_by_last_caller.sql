-- uses: unused_tables_report
SELECT translate(coalesce(last_called_by, '(unknown)'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS caller,
       count(*) AS table_count, count(DISTINCT (project_id, dataset_id)) AS dataset_count,
       count(*) FILTER (severity_groups = 'never used') AS never_used,
       coalesce(sum(size_gb), 0) AS size_gb, coalesce(sum(annual_cost), 0) AS annual_cost,
       first(full_table ORDER BY annual_cost DESC NULLS LAST, full_table) AS costliest_table
FROM unused_tables_report
GROUP BY caller
