-- uses: catalog_columns
WITH views(project_id, dataset_id, table_id, view_definition) AS (FROM view_definitions)
SELECT project_id, dataset_id, table_id, 'no_columns' AS problem
FROM warehouse_tables ANTI JOIN catalog_columns USING (project_id, dataset_id, table_id)
UNION
SELECT project_id, dataset_id, table_id, 'unknown_type'
FROM warehouse_tables WHERE coalesce(type, 0) NOT IN (1, 2, 3)
UNION
SELECT project_id, dataset_id, table_id, 'bad_size'
FROM warehouse_tables WHERE coalesce(size_bytes, -1) < 0
UNION
SELECT project_id, dataset_id, table_id, 'no_definition'
FROM warehouse_tables
ANTI JOIN (FROM views WHERE view_definition IS NOT NULL) USING (project_id, dataset_id, table_id)
WHERE type = 2
UNION
SELECT project_id, dataset_id, table_id, 'not_in_table_catalog'
FROM (FROM catalog_columns UNION ALL BY NAME FROM views)
ANTI JOIN warehouse_tables USING (project_id, dataset_id, table_id)
