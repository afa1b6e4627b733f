-- uses: accesses
WITH counted AS (
    SELECT project_id, dataset_id, table_id,
           count(*) FILTER (access_date BETWEEN '2024-06-01' AND '2024-06-30') AS recent_accesses,
           count(*) FILTER (access_date BETWEEN '2024-01-03' AND '2024-05-31') AS earlier_accesses
    FROM accesses
    GROUP BY ALL
)
SELECT *, earlier_accesses / 5 AS expected_accesses,
       CASE WHEN earlier_accesses >= greatest(25, 15 * recent_accesses) THEN 'collapsed'
            WHEN 5 * recent_accesses >= greatest(25, 3 * earlier_accesses) THEN 'surged'
       END AS trend
FROM counted
WHERE trend IS NOT NULL
