-- Each catalog column once, with its table's name also folded over date shards.
SELECT DISTINCT table_catalog AS project_id, table_schema AS dataset_id, table_name AS table_id,
       column_name, data_type,
       regexp_replace(table_name, '_[0-9]{8}', '', 'g') AS family,
       regexp_replace(concat_ws('.', table_catalog, table_schema, table_name), '_[0-9]{8}', '', 'g')
           AS folded_name
FROM warehouse_columns
