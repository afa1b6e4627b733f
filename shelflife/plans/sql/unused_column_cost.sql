-- uses: catalog_tables, catalog_columns, unused_columns_report
SELECT project_id, dataset_id, table_id, count(*) AS column_count,
       count(r.column_name) AS unused_count, cost * unused_count / column_count AS monthly_cost,
       monthly_cost * 12 AS annual_cost
FROM catalog_tables
JOIN catalog_columns AS c USING (project_id, dataset_id, table_id)
LEFT JOIN unused_columns_report AS r ON r.table_name = folded_name AND r.column_name = c.column_name
GROUP BY project_id, dataset_id, table_id, cost
HAVING unused_count > 0
