WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(payload) THEN payload END::JSON AS j FROM job_export_lines
), fields AS (
    SELECT line_id, j, j ->> 'job_project' AS job_project, j ->> 'job_id' AS job_id,
           j ->> 'start_time' AS time_text, json_type(j, '$.referenced_tables') AS list_type,
           CASE WHEN regexp_full_match(
               time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
           ) THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ))) END AS start_time
    FROM parsed
), judged AS (
    SELECT *,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' OR list_type NOT IN ('NULL', 'ARRAY')
                  OR NOT list_has_all(['OBJECT'], json_type(j, '$.referenced_tables[*]'))
                THEN 'malformed'
                WHEN coalesce(job_id, '') = '' OR coalesce(job_project, '') = '' THEN 'no_key'
                WHEN time_text IS NOT NULL AND start_time IS NULL THEN 'bad_time' END AS fault
    FROM fields
), loaded AS (
    SELECT * FROM judged WHERE fault IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY job_project, job_id)
)
SELECT line_id, 'loaded' AS status, job_project, job_id, j ->> 'user_email' AS user_email,
       j ->> 'job_type' AS job_type, start_time, j ->> 'query' AS query,
       coalesce(json_array_length(j, '$.referenced_tables'), 0)::INT AS reference_count
FROM loaded
UNION ALL BY NAME
SELECT line_id, coalesce(fault, 'repeat') AS status FROM judged ANTI JOIN loaded USING (line_id)
