-- uses: accesses
WITH dangling AS (
    SELECT project_id, dataset_id, table_id, count(*) AS access_count,
           count(DISTINCT user_email) AS user_count, max(access_date) AS last_access_date
    FROM accesses ANTI JOIN warehouse_tables USING (project_id, dataset_id, table_id)
    GROUP BY ALL
)
SELECT project_id, dataset_id, table_id,
       CASE WHEN table_id LIKE '%*' THEN 'wildcard'
            WHEN project_id NOT IN (SELECT project_id FROM warehouse_projects)
            THEN 'foreign project'
            WHEN [project_id, dataset_id, table_id]
                 IN (SELECT [project_id, dataset_id, table_id] FROM table_snapshots)
            THEN 'left the catalog'
            WHEN [project_id, dataset_id] IN (SELECT [project_id, dataset_id] FROM warehouse_tables)
            THEN 'unknown table'
            ELSE 'unknown dataset' END AS reason,
       access_count, user_count, last_access_date
FROM dangling
