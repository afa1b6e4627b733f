-- Each started query with each fully named table that it reads.
-- uses: job_references
SELECT *, start_time::DATE AS access_date
FROM job_references
WHERE query IS NOT NULL AND start_time IS NOT NULL AND full_table IS NOT NULL
