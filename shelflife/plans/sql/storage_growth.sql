-- uses: snapshot_calendar
WITH sized AS (
    SELECT DISTINCT snapshot_date, project_id, dataset_id, table_id,
           coalesce(size_bytes, 0) AS bytes
    FROM table_snapshots
), shifted AS (
    SELECT next_date AS snapshot_date, project_id, dataset_id, table_id, bytes AS bytes_before
    FROM sized JOIN snapshot_calendar USING (snapshot_date)
), paired AS (
    FROM sized FULL JOIN shifted USING (snapshot_date, project_id, dataset_id, table_id)
), grid AS (
    SELECT DISTINCT project_id, unnest((SELECT list(snapshot_date) FROM snapshot_calendar))
               AS snapshot_date
    FROM sized
)
SELECT project_id, snapshot_date, count(bytes) AS table_count,
       coalesce(sum(bytes), 0)::BIGINT AS size_bytes, size_bytes / 1e9 * 0.02 AS monthly_cost,
       if(number > 1, coalesce(sum(bytes) FILTER (bytes_before IS NULL), 0), NULL)::BIGINT
           AS added_bytes,
       if(number > 1, coalesce(sum(bytes_before) FILTER (bytes IS NULL), 0), NULL)::BIGINT
           AS removed_bytes,
       if(number > 1, coalesce(sum(bytes - bytes_before), 0), NULL)::BIGINT AS resized_bytes
FROM grid
JOIN snapshot_calendar USING (snapshot_date)
LEFT JOIN paired USING (project_id, snapshot_date)
GROUP BY project_id, snapshot_date, number
