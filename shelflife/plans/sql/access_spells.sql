-- Each table's distinct access dates, each with the next one.
-- uses: accesses
SELECT *,
       lead(access_date) OVER (PARTITION BY project_id, dataset_id, table_id ORDER BY access_date)
           AS next_date
FROM (SELECT DISTINCT project_id, dataset_id, table_id, access_date FROM accesses)
