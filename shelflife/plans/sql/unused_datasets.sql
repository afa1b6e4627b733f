-- uses: catalog_tables, accesses
SELECT project_id, dataset_id, count(*) AS table_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, coalesce(sum(cost), 0) AS monthly_cost,
       last_access_date, max(creation_date) AS newest_creation_date
FROM catalog_tables
LEFT JOIN (
    SELECT project_id, dataset_id, max(access_date) AS last_access_date FROM accesses GROUP BY ALL
) USING (project_id, dataset_id)
WHERE last_access_date IS NULL OR last_access_date < DATE '2024-04-02'
GROUP BY ALL
HAVING newest_creation_date < DATE '2024-04-02'
