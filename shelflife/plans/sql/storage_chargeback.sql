-- uses: catalog_tables, accesses
WITH shares AS (
    SELECT *,
           coalesce(cost, 0) / count(*) OVER (PARTITION BY project_id, dataset_id, table_id) AS part
    FROM catalog_tables
    LEFT JOIN (FROM accesses WHERE access_date >= DATE '2024-04-02')
    USING (project_id, dataset_id, table_id)
)
SELECT project_id AS owner_project, coalesce(job_project, project_id) AS charged_project,
       if(job_project IS NULL, 'idle', 'used') AS basis,
       count(DISTINCT (dataset_id, table_id)) AS table_count, sum(part) AS monthly_cost
FROM shares
GROUP BY ALL
