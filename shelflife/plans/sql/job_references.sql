-- Each job with each distinct entry of its reference list.
-- uses: jobs
SELECT DISTINCT * EXCLUDE (entry), entry.project_id, entry.dataset_id, entry.table_id,
       entry.project_id || '.' || entry.dataset_id || '.' || entry.table_id AS full_table
FROM (SELECT * EXCLUDE (referenced_tables), unnest(referenced_tables) AS entry FROM jobs)
