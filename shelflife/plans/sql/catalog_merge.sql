WITH was AS (
    SELECT DISTINCT * FROM table_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT project_id, dataset_id, table_id,
       coalesce(now.creation_time, was.creation_time) AS creation_time,
       if(now.creation_time IS NULL, was.size_bytes, now.size_bytes) AS size_bytes,
       if(now.creation_time IS NULL, was.type, now.type) AS type,
       CASE WHEN was.creation_time IS NULL THEN 'created'
            WHEN now.creation_time IS NULL THEN 'dropped'
            WHEN was.creation_time <> now.creation_time THEN 'replaced'
            WHEN was.size_bytes IS DISTINCT FROM now.size_bytes
              OR was.type IS DISTINCT FROM now.type THEN 'updated'
            ELSE 'unchanged' END AS change,
       coalesce(now.size_bytes, 0) - coalesce(was.size_bytes, 0) AS size_change
FROM was FULL JOIN warehouse_tables AS now USING (project_id, dataset_id, table_id)
