-- uses: accesses
SELECT project_id, dataset_id, table_id, min(start_time) AS first_access,
       max(start_time) AS last_access, count(*) AS access_count,
       first(user_email ORDER BY start_time DESC, job_project, job_id) AS last_called_by
FROM accesses
GROUP BY ALL
