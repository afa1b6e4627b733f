-- uses: catalog_tables, total_logs_report
WITH called AS (
    SELECT *, DATE '2024-07-01' - last_run_date AS idle
    FROM catalog_tables LEFT JOIN total_logs_report USING (project_id, dataset_id, table_id)
    QUALIFY row_number() OVER (
        PARTITION BY project_id, dataset_id, table_id
        ORDER BY last_run_date DESC NULLS LAST, user_email NULLS LAST
    ) = 1
)
SELECT full_table, coalesce(last_run_date, DATE '1980-01-11') AS last_modified_date,
       CASE WHEN last_run_date = creation_date AND idle > 30 THEN 'never used'
            WHEN idle IS NULL AND DATE '2024-07-01' - creation_date >= 180 THEN '6 months unused'
            WHEN idle BETWEEN 91 AND 180 THEN '3 months unused' END AS severity_groups,
       round(size_bytes / 1e9) AS size_gb, round(cost) AS monthly_cost,
       round(cost) * 12 AS annual_cost, user_email AS last_called_by,
       project_id, dataset_id, table_id, type_label AS type, creation_date
FROM called
WHERE severity_groups IS NOT NULL
