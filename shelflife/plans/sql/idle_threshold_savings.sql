-- uses: catalog_tables, last_accesses
WITH aged AS (
    SELECT *, DATE '2024-07-01' - greatest(creation_date, last_access_date) AS idle,
           unnest([30, 90, 180]) AS threshold_days
    FROM catalog_tables LEFT JOIN last_accesses USING (project_id, dataset_id, table_id)
)
SELECT project_id, threshold_days, count(*) FILTER (idle > threshold_days) AS table_count,
       coalesce(sum(size_bytes) FILTER (idle > threshold_days), 0)::BIGINT AS size_bytes,
       coalesce(sum(cost) FILTER (idle > threshold_days), 0) * 12 AS annual_saving
FROM aged
GROUP BY project_id, threshold_days
