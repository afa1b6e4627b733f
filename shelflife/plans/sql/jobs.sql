-- Each logged job once.
SELECT DISTINCT * FROM job_log
