-- uses: total_logs_report
SELECT project_id, dataset_id, table_id, max(last_run_date) AS last_run_date,
       first(user_email ORDER BY last_run_date DESC NULLS LAST, user_email) AS last_called_by
FROM total_logs_report
GROUP BY ALL
