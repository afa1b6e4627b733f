-- uses: catalog_tables, unused_tables_report, lineage_edges, view_dependencies
WITH RECURSIVE dependents AS (
    FROM (
        SELECT source_table AS full_table, target_table AS dependent FROM lineage_edges
        UNION SELECT source_table, view_table FROM view_dependencies WHERE depth = 1
    )
    WHERE dependent <> full_table AND dependent IN (SELECT full_table FROM catalog_tables)
), reported AS (
    SELECT project_id, dataset_id, table_id, full_table, count(dependent) AS dependent_count
    FROM unused_tables_report LEFT JOIN dependents USING (full_table)
    GROUP BY ALL
), waves(full_table, wave) USING KEY (full_table) AS (
    SELECT full_table, 1 FROM reported WHERE dependent_count = 0
    UNION ALL
    SELECT r.full_table, max(done.wave) + 1
    FROM reported AS r
    JOIN dependents USING (full_table)
    JOIN recurring.waves AS done ON done.full_table = dependent
    GROUP BY r.full_table, dependent_count
    HAVING count(DISTINCT dependent) = dependent_count
       AND max(done.wave) = (SELECT max(wave) FROM waves)
)
SELECT project_id, dataset_id, table_id, dependent_count, wave
FROM reported LEFT JOIN waves USING (full_table)
