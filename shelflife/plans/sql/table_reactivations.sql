-- uses: accesses, access_spells
SELECT project_id, dataset_id, table_id, next_date AS reused_on, s.access_date AS idle_since,
       (next_date - s.access_date)::INT AS gap_days,
       first(user_email ORDER BY start_time, job_project, job_id) AS reused_by
FROM access_spells AS s JOIN accesses AS a USING (project_id, dataset_id, table_id)
WHERE a.access_date = next_date AND gap_days > 90
GROUP BY ALL
