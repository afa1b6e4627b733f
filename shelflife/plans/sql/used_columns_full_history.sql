-- uses: accesses, column_mentions
SELECT project_id, dataset_id,
       replace(regexp_replace(table_id, '(?s)_[0-9].*', ''), '_*', '') AS table_id, column_name,
       count(DISTINCT (job_project, job_id)) AS job_count,
       min(access_date) AS first_run_date, max(access_date) AS last_run_date
FROM accesses JOIN column_mentions USING (job_project, job_id)
GROUP BY ALL
