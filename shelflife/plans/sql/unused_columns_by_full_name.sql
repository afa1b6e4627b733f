-- uses: catalog_columns, used_columns_report
SELECT folded_name AS table_name, c.column_name, max(u.last_run_date) AS last_run_date,
       if(count(u.column_name) = 0, 'more than 6', 'bet.3 and 6 m') AS severity_group
FROM catalog_columns AS c
LEFT JOIN used_columns_report AS u
  ON u.project_id = c.project_id AND u.dataset_id = c.dataset_id
 AND u.table_id = c.family AND u.column_name = c.column_name
WHERE u.column_name IS NULL OR u.last_run_date < DATE '2024-04-02'
GROUP BY folded_name, c.column_name
