-- uses: jobs, column_mentions
SELECT * FROM (
    SELECT column_name, count(*) AS job_estimate, (SELECT count(query) FROM jobs) AS query_jobs
    FROM column_mentions
    GROUP BY column_name
)
WHERE job_estimate * 200 >= query_jobs
