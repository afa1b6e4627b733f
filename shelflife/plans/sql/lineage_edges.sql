-- uses: writes, job_references
SELECT full_table AS source_table,
       concat_ws('.', w.project_id, w.dataset_id, w.table_id) AS target_table,
       count(DISTINCT (job_project, job_id)) AS job_count,
       min(w.start_time)::DATE AS first_date, max(w.start_time)::DATE AS last_date
FROM writes AS w JOIN job_references USING (job_project, job_id)
WHERE source_table <> target_table
GROUP BY ALL
