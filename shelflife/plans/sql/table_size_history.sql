-- uses: snapshot_calendar
WITH runs AS (
    SELECT *, number - dense_rank() OVER (
        PARTITION BY project_id, dataset_id, table_id, creation_time, size_bytes, type
        ORDER BY number
    ) AS run
    FROM table_snapshots JOIN snapshot_calendar USING (snapshot_date)
)
SELECT project_id, dataset_id, table_id, min(snapshot_date) AS valid_from,
       first(next_date ORDER BY number DESC) AS valid_to, creation_time, size_bytes, type
FROM runs
GROUP BY project_id, dataset_id, table_id, creation_time, size_bytes, type, run
