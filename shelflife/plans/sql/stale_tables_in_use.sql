-- uses: writes, accesses
WITH write_dates AS (
    SELECT DISTINCT project_id, dataset_id, table_id, start_time::DATE AS written_on
    FROM writes SEMI JOIN warehouse_tables USING (project_id, dataset_id, table_id)
), gaps AS (
    SELECT *, written_on - lag(written_on) OVER (
        PARTITION BY project_id, dataset_id, table_id ORDER BY written_on
    ) AS gap
    FROM write_dates
), regular AS (
    SELECT project_id, dataset_id, table_id, count(*) AS write_days, max(gap)::INT AS longest_gap,
           max(written_on) AS last_write_date, last_write_date + 2 * longest_gap AS due_date
    FROM gaps
    GROUP BY project_id, dataset_id, table_id
    HAVING write_days >= 5
)
SELECT regular.*, count(*) AS stale_reads, max(access_date) AS last_access_date
FROM regular JOIN accesses USING (project_id, dataset_id, table_id)
WHERE due_date < DATE '2024-07-01' AND access_date > due_date AND access_date >= DATE '2024-06-01'
GROUP BY ALL
