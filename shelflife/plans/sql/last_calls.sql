-- The last job with a query that called each table, in each project's log.
-- uses: job_references
SELECT *, start_time::DATE AS last_run_date
FROM job_references
WHERE query IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_project, project_id, dataset_id, table_id
    ORDER BY start_time DESC NULLS LAST, job_id
) = 1
