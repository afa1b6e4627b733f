-- Each accessed table's latest access date.
-- uses: accesses
SELECT project_id, dataset_id, table_id, max(access_date) AS last_access_date
FROM accesses
GROUP BY ALL
