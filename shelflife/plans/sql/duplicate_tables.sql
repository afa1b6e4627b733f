-- uses: catalog_tables, catalog_columns
WITH schemas AS (
    SELECT project_id, dataset_id, table_id,
           list([column_name, data_type] ORDER BY column_name) AS typed_columns
    FROM catalog_columns
    GROUP BY ALL
)
SELECT project_id, dataset_id, table_id, first(full_table) OVER by_age AS original_table,
       count(*) OVER alike AS group_size,
       if(row_number() OVER by_age = 1, 0, cost) AS spare_monthly_cost
FROM catalog_tables JOIN schemas USING (project_id, dataset_id, table_id)
WHERE type = 1 AND size_bytes > 0 AND row_count IS NOT NULL
WINDOW alike AS (PARTITION BY size_bytes, row_count, typed_columns),
       by_age AS (PARTITION BY size_bytes, row_count, typed_columns
                  ORDER BY creation_time, project_id, dataset_id, table_id)
QUALIFY group_size > 1
