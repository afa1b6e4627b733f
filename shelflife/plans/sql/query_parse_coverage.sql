-- uses: jobs, job_references, column_mentions, catalog_columns
WITH credited AS MATERIALIZED (
    SELECT DISTINCT job_project, job_id, project_id, dataset_id, table_id, column_name
    FROM column_mentions JOIN job_references USING (job_project, job_id)
), known AS (
    SELECT DISTINCT job_project, job_id, column_name, true AS is_known
    FROM credited JOIN catalog_columns USING (project_id, dataset_id, table_id, column_name)
)
SELECT job_project, count(DISTINCT job_id) AS query_jobs,
       count(*) FILTER (column_name IS NULL) AS jobs_without_mentions,
       count(column_name) AS mention_count, count(is_known) AS known_mentions
FROM jobs
LEFT JOIN column_mentions USING (job_project, job_id)
LEFT JOIN known USING (job_project, job_id, column_name)
WHERE query IS NOT NULL
GROUP BY job_project
