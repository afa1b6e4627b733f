-- uses: catalog_tables, writes, job_references
SELECT project_id, dataset_id, table_id, count(*) AS write_count,
       max(start_time)::DATE AS last_write_date,
       coalesce(sum(total_bytes_processed), 0)::BIGINT AS bytes_processed,
       coalesce(cost, 0) AS monthly_cost
FROM catalog_tables AS t JOIN writes USING (project_id, dataset_id, table_id)
WHERE start_time >= DATE '2024-04-02' AND NOT EXISTS (
    FROM job_references AS r
    WHERE r.start_time >= DATE '2024-04-02'
      AND r.project_id = t.project_id AND r.dataset_id = t.dataset_id
      AND (r.table_id = t.table_id
           OR r.table_id LIKE '%*' AND starts_with(t.table_id, r.table_id[:-2]))
      AND r.destination_table IS DISTINCT FROM struct_pack(t.project_id, t.dataset_id, t.table_id)
)
GROUP BY ALL
