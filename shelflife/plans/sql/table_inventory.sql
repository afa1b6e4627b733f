-- uses: catalog_tables, last_accesses
SELECT project_id, dataset_id, table_id, type_label AS type, creation_date, last_access_date,
       (DATE '2024-07-01' - last_access_date)::INT AS idle_days,
       CASE WHEN last_access_date = creation_date AND idle_days > 30 THEN 'never used'
            WHEN idle_days IS NULL
            THEN if(creation_date <= DATE '2024-01-03', '6 months unused', 'young')
            WHEN idle_days > 180 THEN 'long idle'
            WHEN idle_days > 90 THEN '3 months unused'
            ELSE 'in use' END AS state,
       cost AS monthly_cost
FROM catalog_tables LEFT JOIN last_accesses USING (project_id, dataset_id, table_id)
