WITH counted AS (SELECT *, count(*) AS copies FROM job_log GROUP BY ALL),
checked AS (
    SELECT job_project, job_id, unnest([
        if(copies > 1, 'repeated', NULL),
        if(start_time IS NULL, 'no_start', NULL),
        if(end_time < start_time, 'ends_before_start', NULL),
        if(coalesce(user_email, '') = '', 'no_user', NULL),
        if(job_type = 'QUERY' AND query IS NULL, 'no_query', NULL),
        if(len([1 FOR t IN referenced_tables
                IF (t.project_id || t.dataset_id || t.table_id) IS NULL]) > 0,
           'partial_reference', NULL)
    ]) AS problem, copies
    FROM counted
)
SELECT * FROM checked WHERE problem IS NOT NULL
