-- uses: catalog_tables, accesses, last_accesses, lineage_edges, view_dependencies
WITH RECURSIVE feeds AS (
    SELECT source_table, target_table FROM lineage_edges
    UNION SELECT source_table, view_table FROM view_dependencies
), needed(name) AS (
    SELECT full_table FROM (SELECT *, destination_table AS d FROM accesses)
    WHERE access_date >= DATE '2024-04-02' AND (d.project_id || d.dataset_id || d.table_id) IS NULL
    UNION
    SELECT source_table FROM needed JOIN feeds ON target_table = name
)
SELECT project_id, dataset_id, table_id, last_access_date, coalesce(cost, 0) AS monthly_cost
FROM catalog_tables JOIN last_accesses USING (project_id, dataset_id, table_id)
WHERE last_access_date >= DATE '2024-04-02' AND full_table NOT IN (FROM needed)
