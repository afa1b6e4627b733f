-- uses: accesses
WITH replayed AS (
    SELECT snapshot_date, project_id, dataset_id, table_id, size_bytes,
           snapshot_date - epoch_ms(creation_time)::DATE AS age,
           min(snapshot_date - access_date) FILTER (access_date < snapshot_date) AS idle,
           bool_or(access_date - snapshot_date BETWEEN 0 AND 29) AS reused
    FROM table_snapshots LEFT JOIN accesses USING (project_id, dataset_id, table_id)
    WHERE snapshot_date > (SELECT min(access_date) FROM accesses)
    GROUP BY ALL
)
SELECT snapshot_date,
       CASE WHEN idle = age AND idle > 30 THEN 'never used'
            WHEN idle IS NULL AND age >= 180 THEN '6 months unused'
            WHEN idle BETWEEN 91 AND 180 THEN '3 months unused' END AS severity_groups,
       count(*) AS table_count, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       count(*) FILTER (reused) AS reused_tables, reused_tables / table_count AS reuse_rate
FROM replayed
WHERE severity_groups IS NOT NULL
GROUP BY snapshot_date, severity_groups
