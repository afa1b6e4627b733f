-- uses: accesses
WITH weighed AS (
    SELECT job_project, job_id, project_id, dataset_id, table_id, access_date,
           coalesce(total_bytes_processed, 0) AS bytes,
           greatest(
               first(size_bytes ORDER BY snapshot_date DESC) FILTER (snapshot_date <= access_date),
               0
           ) AS weight
    FROM accesses LEFT JOIN table_snapshots USING (project_id, dataset_id, table_id)
    GROUP BY ALL
), split AS (
    SELECT *, sum(weight) OVER job AS job_weight,
           bytes * if(job_weight > 0, weight / job_weight, 1 / count(*) OVER job) AS part
    FROM weighed
    WINDOW job AS (PARTITION BY job_project, job_id)
)
SELECT project_id, dataset_id, table_id, date_trunc('month', access_date)::DATE AS month_start,
       count(*) AS access_count, sum(part) AS scanned_bytes
FROM split
GROUP BY ALL
