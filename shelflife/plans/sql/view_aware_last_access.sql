-- uses: catalog_tables, accesses, last_accesses, view_dependencies
WITH passed_down AS (
    SELECT source_table, max(access_date) AS view_date
    FROM view_dependencies JOIN accesses ON full_table = view_table
    GROUP BY ALL
)
SELECT project_id, dataset_id, table_id, last_access_date AS direct_date, view_date,
       greatest(direct_date, view_date) AS last_access_date,
       (view_date >= '2024-04-02') IS TRUE AND (direct_date >= '2024-04-02') IS NOT TRUE
           AS used_only_through_views
FROM catalog_tables
LEFT JOIN last_accesses USING (project_id, dataset_id, table_id)
LEFT JOIN passed_down ON source_table = full_table
