-- uses: catalog_columns
WITH known AS (
    SELECT project_id, dataset_id FROM warehouse_datasets
    UNION SELECT project_id, dataset_id FROM warehouse_tables
    UNION SELECT project_id, dataset_id FROM catalog_columns
), counted AS (
    SELECT *,
           (SELECT count(*) FROM warehouse_datasets JOIN warehouse_projects USING (project_id)
            WHERE project_id = k.project_id AND dataset_id = k.dataset_id) AS listings,
           (SELECT count(*) FROM warehouse_tables
            WHERE project_id = k.project_id AND dataset_id = k.dataset_id) AS table_count,
           (SELECT count(*) FROM catalog_columns
            WHERE project_id = k.project_id AND dataset_id = k.dataset_id) AS column_count
    FROM known AS k
)
SELECT project_id, dataset_id,
       CASE WHEN listings = 0 THEN 'unlisted'
            WHEN table_count = 0 AND column_count = 0 THEN 'empty'
            WHEN table_count = 0 THEN 'tables missing'
            WHEN column_count = 0 THEN 'columns missing'
            ELSE 'loaded' END AS status,
       table_count, column_count
FROM counted
