-- Each successful write of a fully named table.
-- uses: jobs
SELECT job_project, job_id, user_email, start_time, total_bytes_processed,
       destination_table.project_id, destination_table.dataset_id, destination_table.table_id
FROM jobs
WHERE error_reason IS NULL AND start_time IS NOT NULL
  AND destination_table.project_id IS NOT NULL
  AND destination_table.dataset_id IS NOT NULL
  AND destination_table.table_id IS NOT NULL
