-- uses: unused_tables_report, job_references, writes
WITH reported AS (
    SELECT project_id, dataset_id, table_id, severity_groups FROM unused_tables_report
),
recent AS (FROM job_references WHERE start_time >= DATE '2024-04-02'),
doubts AS (
    SELECT *, 'other location' AS doubt
    FROM reported
    SEMI JOIN (FROM warehouse_datasets WHERE data_location <> 'US') USING (project_id, dataset_id)
    UNION ALL
    SELECT *, 'no project log' FROM reported ANTI JOIN job_log ON job_project = project_id
    UNION ALL
    SELECT *, 'read without query'
    FROM reported SEMI JOIN (FROM recent WHERE query IS NULL)
    USING (project_id, dataset_id, table_id)
    UNION ALL
    SELECT *, 'wildcard read'
    FROM reported AS t SEMI JOIN recent AS r
      ON r.project_id = t.project_id AND r.dataset_id = t.dataset_id
     AND r.table_id LIKE '%*' AND starts_with(t.table_id, r.table_id[:-2])
    UNION ALL
    SELECT *, 'still written'
    FROM reported SEMI JOIN (FROM writes WHERE start_time >= DATE '2024-04-02')
    USING (project_id, dataset_id, table_id)
)
SELECT project_id, dataset_id, table_id, doubt, severity_groups FROM doubts
