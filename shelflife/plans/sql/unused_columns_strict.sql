-- uses: accesses, column_mentions, catalog_columns
WITH uses AS (
    SELECT project_id, dataset_id, table_id, lower(column_name) AS name, max(access_date) AS used_on
    FROM accesses JOIN column_mentions USING (job_project, job_id)
    GROUP BY ALL
)
SELECT c.project_id, c.dataset_id, c.table_id, c.column_name, max(used_on) AS last_run_date,
       if(last_run_date >= DATE '2024-01-03', 'bet.3 and 6 m', 'more than 6') AS severity_group
FROM catalog_columns AS c
LEFT JOIN uses AS u
  ON u.project_id = c.project_id AND u.dataset_id = c.dataset_id
 AND name = translate(c.column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
 AND (u.table_id = c.table_id OR u.table_id LIKE '%*' AND starts_with(c.table_id, u.table_id[:-2]))
GROUP BY c.project_id, c.dataset_id, c.table_id, c.column_name
HAVING last_run_date IS NULL OR last_run_date < DATE '2024-04-02'
