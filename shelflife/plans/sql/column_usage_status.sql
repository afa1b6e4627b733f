-- uses: catalog_columns, used_columns_report
SELECT c.project_id, c.dataset_id, c.table_id, c.column_name, count(u.column_name) AS match_count,
       count(*) FILTER (u.project_id <> c.project_id OR u.dataset_id <> c.dataset_id)
           AS foreign_matches,
       count(*) FILTER (u.last_run_date < DATE '2024-04-02') AS old_matches,
       max(u.last_run_date) AS last_run_date,
       CASE WHEN match_count = 0 THEN 'more than 6'
            WHEN max(u.last_run_date) < DATE '2024-04-02' THEN 'bet.3 and 6 m'
            ELSE 'used in last 3 m' END AS severity_group
FROM catalog_columns AS c
LEFT JOIN used_columns_report AS u ON u.table_id = c.family AND u.column_name = c.column_name
GROUP BY c.project_id, c.dataset_id, c.table_id, c.column_name
