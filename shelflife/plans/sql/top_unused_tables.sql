-- uses: sized_unused_tables
SELECT project_id,
       row_number() OVER (
           PARTITION BY project_id ORDER BY size_bytes DESC, dataset_id, table_id
       )::INT AS size_rank,
       dataset_id, table_id, size_bytes, severity_groups, annual_cost, last_called_by
FROM sized_unused_tables
WHERE size_bytes > 0
QUALIFY size_rank <= 10
