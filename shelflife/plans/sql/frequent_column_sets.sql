-- uses: accesses, column_mentions, catalog_columns
WITH credited AS MATERIALIZED (
    SELECT DISTINCT job_project, job_id, project_id, dataset_id, table_id, column_name
    FROM accesses JOIN column_mentions USING (job_project, job_id)
), items AS MATERIALIZED (
    SELECT DISTINCT job_project, job_id, project_id, dataset_id, table_id, column_name AS name
    FROM credited JOIN catalog_columns USING (project_id, dataset_id, table_id, column_name)
), pairs AS (
    SELECT job_project, job_id, project_id, dataset_id, table_id, [a.name, b.name] AS names
    FROM items AS a JOIN items AS b USING (job_project, job_id, project_id, dataset_id, table_id)
    WHERE a.name < b.name
), triples AS (
    SELECT job_project, job_id, project_id, dataset_id, table_id, list_append(names, name)
    FROM pairs JOIN items USING (job_project, job_id, project_id, dataset_id, table_id)
    WHERE names[2] < name
), totals AS (
    SELECT project_id, dataset_id, table_id, count(*) AS baskets FROM accesses GROUP BY ALL
)
SELECT project_id, dataset_id, table_id, array_to_string(names, ',') AS column_names,
       len(names)::INT AS set_size, count(*) AS access_count, count(*) / baskets AS support
FROM (FROM pairs UNION ALL FROM triples) JOIN totals USING (project_id, dataset_id, table_id)
GROUP BY project_id, dataset_id, table_id, names, baskets
HAVING count(*) >= 10 AND count(*) * 5 >= baskets
