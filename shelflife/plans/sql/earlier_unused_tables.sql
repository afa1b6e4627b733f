-- The table check's findings on 2024-06-01.
-- uses: accesses
WITH called AS (
    SELECT project_id, dataset_id, table_id, max(access_date) AS called_on
    FROM accesses WHERE access_date < DATE '2024-06-01' GROUP BY ALL
), aged AS (
    SELECT DISTINCT *, snapshot_date - called_on AS idle,
           snapshot_date - epoch_ms(creation_time)::DATE AS age
    FROM table_snapshots LEFT JOIN called USING (project_id, dataset_id, table_id)
    WHERE snapshot_date = DATE '2024-06-01'
)
SELECT project_id, dataset_id, table_id, round(size_bytes / 1e9 * 0.02) * 12 AS annual_cost,
       CASE WHEN idle = age AND idle > 30 THEN 'never used'
            WHEN idle IS NULL AND age >= 180 THEN '6 months unused'
            WHEN idle BETWEEN 91 AND 180 THEN '3 months unused' END AS severity_groups
FROM aged
WHERE severity_groups IS NOT NULL
