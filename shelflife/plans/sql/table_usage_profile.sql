-- uses: accesses
WITH named AS (
    SELECT *,
           translate(user_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS who,
           count(who) OVER (PARTITION BY project_id, dataset_id, table_id, who) AS by_user
    FROM accesses
)
SELECT project_id, dataset_id, table_id, count(*) AS access_count,
       count(DISTINCT access_date) AS active_days,
       count(*) FILTER (access_date >= DATE '2024-06-01') AS accesses_30d,
       count(*) FILTER (access_date >= DATE '2024-04-02') AS accesses_90d,
       count(*) FILTER (access_date >= DATE '2024-01-03') AS accesses_180d,
       count(*) FILTER (job_project <> project_id) AS outside_accesses,
       count(DISTINCT who) AS user_count, first(who ORDER BY by_user DESC, who) AS top_user
FROM named
GROUP BY ALL
