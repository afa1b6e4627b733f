-- uses: accesses
WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY full_table) AS all_jobs
    FROM (SELECT DISTINCT job_project, job_id, full_table FROM accesses)
)
SELECT a.full_table AS table_a, b.full_table AS table_b, count(*) AS shared_jobs,
       a.all_jobs AS jobs_a, b.all_jobs AS jobs_b,
       count(*) / (jobs_a + jobs_b - count(*)) AS overlap
FROM reads AS a JOIN reads AS b USING (job_project, job_id)
WHERE table_a < table_b
GROUP BY table_a, table_b, jobs_a, jobs_b
HAVING count(*) >= 2
