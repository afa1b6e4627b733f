-- The table catalog with dotted names, creation dates, type labels and unrounded monthly costs.
SELECT *, project_id || '.' || dataset_id || '.' || table_id AS full_table,
       epoch_ms(creation_time)::DATE AS creation_date,
       CASE type WHEN 1 THEN 'table' WHEN 2 THEN 'view' WHEN 3 THEN 'External' END AS type_label,
       size_bytes / 1e9 * 0.02 AS cost
FROM warehouse_tables
