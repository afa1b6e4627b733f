-- uses: accesses, last_accesses
WITH covered AS (
    SELECT project_id, dataset_id, t.table_id,
           count(DISTINCT (job_project, job_id)) AS wildcard_jobs, max(access_date) AS wildcard_date
    FROM warehouse_tables AS t JOIN accesses AS a USING (project_id, dataset_id)
    WHERE a.table_id LIKE '%*' AND starts_with(t.table_id, a.table_id[:-2])
    GROUP BY ALL
)
SELECT covered.*, last_access_date AS direct_date,
       greatest(wildcard_date, direct_date) AS last_access_date
FROM covered LEFT JOIN last_accesses USING (project_id, dataset_id, table_id)
