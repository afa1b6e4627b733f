-- uses: accesses
SELECT access_date, job_project, job_id, project_id, dataset_id, table_id, user_email FROM accesses
