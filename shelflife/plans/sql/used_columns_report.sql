-- uses: last_calls, column_mentions
SELECT dataset_id, project_id,
       replace(regexp_replace(table_id, '(?s)_[0-9].*', ''), '_*', '') AS table_id,
       column_name, max(last_run_date) AS last_run_date
FROM last_calls JOIN column_mentions USING (job_project, job_id)
WHERE full_table IS NOT NULL
GROUP BY ALL
