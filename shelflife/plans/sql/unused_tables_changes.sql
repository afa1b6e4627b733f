-- uses: earlier_unused_tables, unused_tables_report
SELECT project_id, dataset_id, table_id,
       was.severity_groups AS old_severity, now.severity_groups AS new_severity,
       CASE WHEN old_severity IS NULL THEN 'new'
            WHEN new_severity IS NULL THEN if(creation_time IS NULL, 'dropped', 'cleared')
            ELSE if(old_severity = new_severity, 'same', 'regraded') END AS change,
       if(new_severity IS NULL, was.annual_cost, now.annual_cost) AS annual_cost
FROM earlier_unused_tables AS was
FULL JOIN unused_tables_report AS now USING (project_id, dataset_id, table_id)
LEFT JOIN warehouse_tables USING (project_id, dataset_id, table_id)
